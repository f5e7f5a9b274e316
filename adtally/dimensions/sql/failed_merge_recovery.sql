WITH taken AS (
    SELECT *,
           greatest(date_trunc('hour', updated_at), TIMESTAMP '2022-09-01 00:00:00') AS run,
           bool_or(id IS NULL) OVER (PARTITION BY run) AS failed
    FROM ad_lineitem_staging
    WHERE updated_at < TIMESTAMP '2022-09-15 15:00:00'
), last_winners AS (
    SELECT * EXCLUDE (run) FROM taken
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id, failed ORDER BY run DESC, updated_at, revenue_type, created_at
    ) = 1
), caught_up AS (
    SELECT * EXCLUDE (failed) FROM last_winners WHERE NOT failed
    UNION ALL
    SELECT * FROM ad_lineitem WHERE id NOT IN (SELECT id FROM last_winners WHERE NOT failed)
), recovered AS (
    SELECT * EXCLUDE (failed) FROM last_winners AS late
    ANTI JOIN caught_up ON caught_up.id = late.id AND caught_up.updated_at >= late.updated_at
    WHERE failed
)
SELECT * FROM recovered
UNION ALL
SELECT * FROM caught_up ANTI JOIN recovered USING (id)
