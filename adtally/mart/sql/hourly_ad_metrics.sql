WITH facts AS (
    SELECT 'impression' AS source, * FROM ad_impression
    UNION ALL
    SELECT 'click', * FROM ad_click
)
SELECT lineitem_id, revenue_type, unit_type, unit_id,
       date_trunc('hour', facts.created_at) AS data_at,
       count(*) FILTER (source = 'impression') AS impression_count,
       count(*) FILTER (source = 'click') AS click_count,
       sum(revenue)::DECIMAL(27, 9) AS revenue_sum
FROM facts
JOIN ad_lineitem ON ad_lineitem.id = lineitem_id
JOIN unit ON unit.id = unit_id
WHERE facts.created_at IS NOT NULL
GROUP BY ALL
