WITH taken AS (
    SELECT *, greatest(date_trunc('hour', updated_at), TIMESTAMP '2022-09-01 00:00:00') AS run
    FROM unit_staging
    WHERE updated_at < TIMESTAMP '2022-09-15 15:00:00'
    QUALIFY NOT bool_or(id IS NULL) OVER (PARTITION BY run)
), winners AS (
    SELECT * EXCLUDE (run) FROM taken
    ANTI JOIN unit_scheduler ON started_at = run AND end_at = run + INTERVAL 1 HOUR
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY run DESC, updated_at, unit_type, created_at
    ) = 1
)
SELECT * FROM winners
UNION ALL
SELECT * FROM unit ANTI JOIN winners USING (id)
