WITH winners AS (
    SELECT * FROM ad_lineitem_staging
    WHERE id IS NOT NULL
      AND updated_at >= TIMESTAMP '2022-09-01 15:00:00' AND updated_at < TIMESTAMP '2022-09-15 15:00:00'
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY updated_at DESC, revenue_type, created_at
    ) = 1
)
SELECT * FROM winners
UNION ALL
SELECT * FROM ad_lineitem ANTI JOIN winners USING (id)
