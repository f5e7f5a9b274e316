WITH schedules(target, first_start, step) AS (
    VALUES ('ad_lineitem', TIMESTAMP '2022-09-01 00:00:00', INTERVAL 1 HOUR),
           ('unit', TIMESTAMP '2022-09-01 00:00:00', INTERVAL 1 HOUR),
           ('m1_d_ad_unit_metrics', TIMESTAMP '2022-09-01 15:00:00', INTERVAL 1 DAY)
), runs AS (
    SELECT target, started_at, started_at + step AS end_at
    FROM (
        SELECT *, unnest(range(first_start, TIMESTAMP '2022-09-15 15:00:00', step)) AS started_at
        FROM schedules
    )
), logs(target, first_count, second_count, started_at, end_at) AS (
    SELECT 'ad_lineitem', * FROM ad_lineitem_scheduler
    UNION ALL
    SELECT 'unit', * FROM unit_scheduler
    UNION ALL
    SELECT 'm1_d_ad_unit_metrics', * FROM m1_d_ad_unit_metrics_scheduler
), targets(target, row_time) AS (
    SELECT 'ad_lineitem', updated_at FROM ad_lineitem
    UNION ALL
    SELECT 'unit', updated_at FROM unit
    UNION ALL
    SELECT 'm1_d_ad_unit_metrics', data_at FROM m1_d_ad_unit_metrics
), logged AS (
    SELECT runs.*,
           count(logs.target) AS run_count,
           count(*) FILTER (first_count = second_count) AS clean_runs
    FROM runs
    LEFT JOIN logs USING (target, started_at, end_at)
    GROUP BY ALL
)
SELECT *,
       CASE WHEN run_count = 0 THEN 'missing' WHEN clean_runs = 0 THEN 'mismatch' ELSE 'ok' END
           AS status,
       (
           SELECT count(*) FROM targets
           WHERE targets.target = logged.target AND started_at <= row_time AND row_time < end_at
       ) AS rows_now
FROM logged
