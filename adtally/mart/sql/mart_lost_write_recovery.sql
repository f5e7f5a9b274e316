WITH mart_keys AS (
    SELECT DISTINCT date_trunc('hour', created_at) AS data_at, lineitem_id, unit_id,
           lineitem_id IN (SELECT id FROM ad_lineitem) AND unit_id IN (SELECT id FROM unit) AS known
    FROM (SELECT * FROM ad_impression UNION ALL SELECT * FROM ad_click)
    WHERE created_at IS NOT NULL
), days AS (
    SELECT date_trunc('day', data_at - INTERVAL 15 HOUR) + INTERVAL 15 HOUR AS started_at,
           count(*) FILTER (known) AS computed,
           count(*) FILTER (known AND data_at >= TIMESTAMP '2022-09-05 09:00:00'
                                  AND data_at < TIMESTAMP '2022-09-06 21:00:00') AS lost
    FROM mart_keys
    GROUP BY ALL
)
SELECT 1 AS pass_no, started_at, started_at + INTERVAL 1 DAY AS end_at,
       computed AS query_count, computed - lost AS mart_count
FROM days
UNION ALL
SELECT 2, started_at, started_at + INTERVAL 1 DAY, computed, computed FROM days WHERE lost > 0
