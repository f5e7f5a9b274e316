WITH hours AS (
    FROM range(TIMESTAMP '2022-09-01 15:00:00', TIMESTAMP '2022-09-21 00:00:00', INTERVAL 1 HOUR)
        AS hours(tick)
), runs AS (
    SELECT destination, tick AS started_at,
           lead(tick) OVER (PARTITION BY destination ORDER BY tick) AS end_at,
           if(tick = TIMESTAMP '2022-09-01 15:00:00', TIMESTAMP '-infinity', tick) AS covered_from
    FROM (
        SELECT 'ad_lineitem' AS destination, tick FROM hours
        WHERE hour(tick) IN (3, 15) AND isodow(tick) <= 5
        UNION ALL
        SELECT 'unit', tick FROM hours WHERE hour(tick) IN (0, 3, 6, 9)
    )
    QUALIFY tick <= TIMESTAMP '2022-09-14 15:00:00'
), covered AS (
    SELECT destination, is_staged, id, started_at
    FROM (
        SELECT 'ad_lineitem' AS destination, false AS is_staged, id, updated_at FROM ad_lineitem
        UNION ALL SELECT 'ad_lineitem', true, id, updated_at FROM ad_lineitem_staging
        UNION ALL SELECT 'unit', false, id, updated_at FROM unit
        UNION ALL SELECT 'unit', true, id, updated_at FROM unit_staging
    )
    JOIN runs USING (destination)
    WHERE updated_at >= covered_from AND updated_at < end_at
), failed AS (
    SELECT DISTINCT destination, started_at, true AS has_failed FROM covered WHERE id IS NULL
), histories AS (
    SELECT *, min(started_at) FILTER (is_staged) OVER (PARTITION BY destination, id) AS replaced_at
    FROM covered ANTI JOIN failed USING (destination, started_at)
)
SELECT destination, started_at, end_at, has_failed IS NULL AS succeeded,
       if(has_failed, NULL, count(DISTINCT id) FILTER (is_staged)) AS staging_count,
       if(has_failed, NULL, count(DISTINCT id) FILTER (
           is_staged OR replaced_at IS NULL OR replaced_at > started_at
       )) AS query_count
FROM runs
LEFT JOIN failed USING (destination, started_at)
LEFT JOIN histories USING (destination, started_at)
GROUP BY destination, started_at, end_at, has_failed
