WITH taken AS (
    SELECT * FROM ad_lineitem_staging
    WHERE updated_at < TIMESTAMP '2022-09-01 01:00:00'
), winners AS (
    SELECT * FROM taken
    WHERE NOT EXISTS (SELECT 1 FROM taken WHERE id IS NULL)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at, revenue_type, created_at) = 1
)
SELECT * FROM winners
UNION ALL
SELECT * FROM ad_lineitem ANTI JOIN winners USING (id)
