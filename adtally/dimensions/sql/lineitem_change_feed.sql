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
SELECT winners.id,
       CASE WHEN stored.id IS NULL THEN 'insert' ELSE 'update' END AS change_kind,
       stored.revenue_type AS old_revenue_type,
       stored.created_at AS old_created_at,
       stored.updated_at AS old_updated_at,
       winners.revenue_type AS new_revenue_type,
       winners.created_at AS new_created_at,
       winners.updated_at AS new_updated_at
FROM winners
LEFT JOIN ad_lineitem AS stored ON stored.id = winners.id
WHERE stored.revenue_type IS DISTINCT FROM winners.revenue_type
   OR stored.created_at IS DISTINCT FROM winners.created_at
   OR stored.updated_at IS DISTINCT FROM winners.updated_at
