WITH facts AS (
    SELECT 'impression' AS source, * FROM ad_impression
    UNION ALL
    SELECT 'click', * FROM ad_click
), lineitems AS (
    SELECT id, coalesce(updated_at, TIMESTAMP '0001-01-01') AS since,
           min(revenue_type) AS revenue_type
    FROM (SELECT * FROM ad_lineitem UNION ALL SELECT * FROM ad_lineitem_staging)
    GROUP BY ALL
), units AS (
    SELECT id, coalesce(updated_at, TIMESTAMP '0001-01-01') AS since,
           min(unit_type) AS unit_type
    FROM (SELECT * FROM unit UNION ALL SELECT * FROM unit_staging)
    GROUP BY ALL
)
SELECT lineitem_id, revenue_type, unit_type, unit_id,
       date_trunc('hour', facts.created_at) AS data_at,
       count(*) FILTER (source = 'impression') AS impression_count,
       count(*) FILTER (source = 'click') AS click_count,
       sum(revenue)::DECIMAL(27, 9) AS revenue_sum
FROM facts
ASOF JOIN lineitems ON lineitems.id = lineitem_id AND facts.created_at >= lineitems.since
ASOF JOIN units ON units.id = unit_id AND facts.created_at >= units.since
WHERE facts.created_at IS NOT NULL
GROUP BY ALL
