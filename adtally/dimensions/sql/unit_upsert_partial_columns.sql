WITH winners AS (
    SELECT id, unit_type, NULL::TIMESTAMP AS created_at, NULL::TIMESTAMP AS updated_at
    FROM unit_staging
    WHERE id IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY id) = 1
)
SELECT * FROM winners
UNION ALL
SELECT * FROM unit ANTI JOIN winners USING (id)
