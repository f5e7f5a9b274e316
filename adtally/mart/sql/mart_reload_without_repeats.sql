WITH facts AS (
    SELECT DISTINCT 'impression' AS source, * FROM ad_impression
    UNION ALL
    SELECT DISTINCT 'click', * FROM ad_click
)
SELECT lineitem_id, revenue_type, unit_type, unit_id,
       date_trunc('hour', facts.created_at) AS data_at,
       count(*) FILTER (source = 'impression') AS impression_count,
       count(*) FILTER (source = 'click') AS click_count,
       sum(revenue)::DECIMAL(27, 9) AS revenue_sum,
       NULL::TIMESTAMP AS created_at,
       NULL::TIMESTAMP AS updated_at
FROM facts
JOIN ad_lineitem ON ad_lineitem.id = lineitem_id
JOIN unit ON unit.id = unit_id
WHERE date_trunc('day', facts.created_at - INTERVAL 15 HOUR) + INTERVAL 40 HOUR
      <= make_timestamp(epoch_us(now()))
GROUP BY ALL
