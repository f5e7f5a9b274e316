WITH facts AS (
    SELECT 'impression' AS source, * FROM ad_impression
    UNION ALL
    SELECT 'click', * FROM ad_click
), mart_keys AS (
    SELECT DISTINCT date_trunc('hour', created_at) AS data_at, lineitem_id, unit_id
    FROM facts
    WHERE lineitem_id IN (SELECT id FROM ad_lineitem) AND unit_id IN (SELECT id FROM unit)
)
SELECT count(data_at) AS mart_count,
       count(data_at) AS query_count,
       started_at,
       started_at + INTERVAL 1 DAY AS end_at
FROM range(TIMESTAMP '2022-09-01 15:00:00', TIMESTAMP '2022-09-17 15:00:00', INTERVAL 1 DAY)
    AS days(started_at)
LEFT JOIN mart_keys ON data_at >= started_at AND data_at < started_at + INTERVAL 1 DAY
GROUP BY started_at
