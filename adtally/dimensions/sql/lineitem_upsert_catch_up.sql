WITH taken AS (
    SELECT *, greatest(date_trunc('hour', updated_at), TIMESTAMP '2022-09-01 00:00:00') AS run
    FROM ad_lineitem_staging
    WHERE updated_at < TIMESTAMP '2022-09-15 15:00:00'
    QUALIFY NOT bool_or(id IS NULL) OVER (PARTITION BY run)
), winners AS (
    SELECT * EXCLUDE (run) FROM taken
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY run DESC, updated_at, revenue_type, created_at
    ) = 1
)
SELECT * FROM winners
UNION ALL
SELECT * FROM ad_lineitem ANTI JOIN winners USING (id)
