WITH taken AS (
    SELECT *, greatest(date_trunc('hour', updated_at), TIMESTAMP '2022-09-01 00:00:00') AS run
    FROM ad_lineitem_staging
    WHERE updated_at < TIMESTAMP '2022-09-15 15:00:00'
    QUALIFY NOT bool_or(id IS NULL) OVER (PARTITION BY run)
), originals AS (
    SELECT id, greatest(date_trunc('hour', updated_at), TIMESTAMP '2022-09-01 00:00:00') AS run
    FROM ad_lineitem
    WHERE updated_at IS NOT NULL
), staged AS (
    SELECT run, count(DISTINCT id) AS ids FROM taken GROUP BY run
), surviving AS (
    SELECT run, count(*) AS ids FROM originals
    WHERE NOT EXISTS (
        SELECT 1 FROM taken WHERE taken.id = originals.id AND taken.run <= originals.run
    )
    GROUP BY run
), failed AS (
    SELECT greatest(date_trunc('hour', updated_at), TIMESTAMP '2022-09-01 00:00:00') AS run
    FROM ad_lineitem_staging
    WHERE id IS NULL AND updated_at IS NOT NULL
)
SELECT coalesce(staged.ids, 0) AS staging_count,
       coalesce(staged.ids, 0) + coalesce(surviving.ids, 0) AS query_count,
       run AS started_at,
       run + INTERVAL 1 HOUR AS end_at
FROM range(TIMESTAMP '2022-09-01 00:00:00', TIMESTAMP '2022-09-15 15:00:00', INTERVAL 1 HOUR)
    AS runs(run)
LEFT JOIN staged USING (run)
LEFT JOIN surviving USING (run)
ANTI JOIN failed USING (run)
