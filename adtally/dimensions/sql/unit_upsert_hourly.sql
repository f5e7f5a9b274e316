WITH taken AS (
    SELECT * FROM unit_staging
    WHERE updated_at >= TIMESTAMP '2022-09-06 02:00:00' AND updated_at < TIMESTAMP '2022-09-06 03:00:00'
), winners AS (
    SELECT * FROM taken
    WHERE NOT EXISTS (SELECT 1 FROM taken WHERE id IS NULL)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at, unit_type, created_at) = 1
)
SELECT * FROM winners
UNION ALL
SELECT * FROM unit ANTI JOIN winners USING (id)
