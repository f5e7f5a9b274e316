WITH facts AS (
    SELECT 'impression' AS source, * FROM ad_impression
    UNION ALL
    SELECT 'click', * FROM ad_click
)
SELECT date_trunc('hour', created_at) AS data_at, lineitem_id, unit_id,
       count(*) FILTER (source = 'impression') AS impression_count,
       count(*) FILTER (source = 'click') AS click_count,
       sum(revenue)::DECIMAL(27, 9) AS revenue_sum
FROM facts
WHERE date_trunc('hour', created_at) + INTERVAL 2 HOUR <= (SELECT max(created_at) FROM facts)
GROUP BY ALL
