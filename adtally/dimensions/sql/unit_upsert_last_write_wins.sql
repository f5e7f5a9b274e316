WITH winners AS (
    SELECT * FROM unit_staging
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY updated_at DESC NULLS LAST, unit_type, created_at
    ) = 1
)
SELECT * FROM winners
UNION ALL
SELECT * FROM unit ANTI JOIN winners USING (id)
