WITH taken AS (
    SELECT *, greatest(date_trunc('hour', updated_at), TIMESTAMP '2022-09-01 00:00:00') AS run
    FROM unit_staging
    WHERE updated_at < TIMESTAMP '2022-09-15 15:00:00'
    QUALIFY NOT bool_or(id IS NULL) OVER (PARTITION BY run)
)
SELECT * FROM unit_staging
EXCEPT ALL
SELECT * EXCLUDE (run) FROM taken
