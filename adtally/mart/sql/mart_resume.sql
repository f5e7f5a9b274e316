WITH facts AS (
    SELECT 'impression' AS source, * FROM ad_impression
    UNION ALL
    SELECT 'click', * FROM ad_click
), open_days AS (
    SELECT since, since + INTERVAL 1 DAY AS until
    FROM range(TIMESTAMP '2022-09-01 15:00:00', TIMESTAMP '2022-09-15 15:00:00', INTERVAL 1 DAY)
        AS days(since)
    EXCEPT
    SELECT started_at, end_at FROM m1_d_ad_unit_metrics_scheduler WHERE mart_count = query_count
)
SELECT * FROM m1_d_ad_unit_metrics
WHERE NOT EXISTS (SELECT 1 FROM open_days WHERE since <= data_at AND data_at < until)
UNION ALL BY NAME
SELECT lineitem_id, revenue_type, unit_type, unit_id,
       date_trunc('hour', facts.created_at) AS data_at,
       count(*) FILTER (source = 'impression') AS impression_count,
       count(*) FILTER (source = 'click') AS click_count,
       sum(revenue)::DECIMAL(27, 9) AS revenue_sum
FROM facts
JOIN ad_lineitem ON ad_lineitem.id = lineitem_id
JOIN unit ON unit.id = unit_id
WHERE EXISTS (SELECT 1 FROM open_days WHERE since <= facts.created_at AND facts.created_at < until)
GROUP BY ALL
