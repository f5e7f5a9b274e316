WITH facts AS (
    SELECT 'impression' AS source, * FROM ad_impression
    UNION ALL
    SELECT 'click', * FROM ad_click
), lineitems AS (
    SELECT id, revenue_type, false AS pending FROM ad_lineitem
    UNION ALL
    SELECT id, revenue_type, true FROM ad_lineitem_staging ANTI JOIN ad_lineitem USING (id)
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY updated_at DESC NULLS LAST, revenue_type
    ) = 1
), units AS (
    SELECT id, unit_type, false AS pending FROM unit
    UNION ALL
    SELECT id, unit_type, true FROM unit_staging ANTI JOIN unit USING (id)
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY updated_at DESC NULLS LAST, unit_type
    ) = 1
)
SELECT lineitem_id, revenue_type, unit_type, unit_id,
       date_trunc('hour', facts.created_at) AS data_at,
       count(*) FILTER (source = 'impression') AS impression_count,
       count(*) FILTER (source = 'click') AS click_count,
       sum(revenue)::DECIMAL(27, 9) AS revenue_sum
FROM facts
JOIN lineitems ON lineitems.id = lineitem_id
JOIN units ON units.id = unit_id
WHERE facts.created_at IS NOT NULL AND (lineitems.pending OR units.pending)
GROUP BY ALL
