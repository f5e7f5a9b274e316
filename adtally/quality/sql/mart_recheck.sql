WITH facts AS (
    SELECT 'impression' AS source, * FROM ad_impression
    UNION ALL
    SELECT 'click', * FROM ad_click
), due_days AS (
    SELECT DISTINCT date_trunc('day', created_at - INTERVAL 15 HOUR) AS day
    FROM facts
    WHERE day + INTERVAL 40 HOUR <= make_timestamp(epoch_us(now()))
)
SELECT * FROM m1_d_ad_unit_metrics
WHERE data_at IS NULL
   OR date_trunc('day', data_at - INTERVAL 15 HOUR) NOT IN (SELECT day FROM due_days)
UNION ALL BY NAME
SELECT lineitem_id, revenue_type, unit_type, unit_id,
       date_trunc('hour', facts.created_at) AS data_at,
       count(*) FILTER (source = 'impression') AS impression_count,
       count(*) FILTER (source = 'click') AS click_count,
       sum(revenue)::DECIMAL(27, 9) AS revenue_sum
FROM facts
JOIN ad_lineitem ON ad_lineitem.id = lineitem_id
JOIN unit ON unit.id = unit_id
WHERE date_trunc('day', facts.created_at - INTERVAL 15 HOUR) + INTERVAL 40 HOUR
      <= make_timestamp(epoch_us(now()))
GROUP BY ALL
