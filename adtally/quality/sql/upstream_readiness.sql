WITH runs AS (
    SELECT run, unnest([-3600, 0, 3600]) AS shift_seconds
    FROM range(TIMESTAMP '2022-09-01 00:00:00', TIMESTAMP '2022-09-15 15:00:00', INTERVAL 1 HOUR)
        AS hours(run)
), waiting AS (
    SELECT greatest(date_trunc('hour', updated_at), TIMESTAMP '2022-09-01 00:00:00') AS run,
           count(*) AS staged_rows
    FROM unit_staging
    WHERE updated_at IS NOT NULL
    GROUP BY ALL
)
SELECT run AS started_at,
       shift_seconds,
       run - to_seconds(shift_seconds) AS upstream_started_at,
       CASE
           WHEN EXISTS (
               SELECT 1 FROM unit_scheduler AS own
               WHERE own.started_at = run AND own.end_at = run + INTERVAL 1 HOUR
           ) THEN 'done'
           WHEN EXISTS (
               SELECT 1 FROM ad_lineitem_scheduler AS upstream
               WHERE upstream.started_at = run - to_seconds(shift_seconds)
                 AND upstream.end_at = upstream.started_at + INTERVAL 1 HOUR
           ) THEN 'ready'
           ELSE 'blocked'
       END AS status,
       coalesce(waiting.staged_rows, 0) AS staged_rows
FROM runs
LEFT JOIN waiting USING (run)
