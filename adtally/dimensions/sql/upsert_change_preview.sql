WITH incoming AS (
    SELECT * FROM unit_staging
    WHERE id IS NOT NULL
      AND updated_at >= TIMESTAMP '2022-09-05 15:00:00' AND updated_at < TIMESTAMP '2022-09-06 15:00:00'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at, unit_type, created_at) = 1
)
SELECT incoming.id,
       CASE
           WHEN unit.id IS NULL THEN 'insert'
           WHEN unit.unit_type IS NOT DISTINCT FROM incoming.unit_type
            AND unit.created_at IS NOT DISTINCT FROM incoming.created_at
            AND unit.updated_at = incoming.updated_at THEN 'unchanged'
           WHEN unit.updated_at > incoming.updated_at THEN 'overwrites_newer'
           ELSE 'update'
       END AS change_kind,
       unit.unit_type AS old_unit_type,
       unit.created_at AS old_created_at,
       unit.updated_at AS old_updated_at,
       incoming.unit_type AS new_unit_type,
       incoming.created_at AS new_created_at,
       incoming.updated_at AS new_updated_at
FROM incoming
LEFT JOIN unit ON unit.id = incoming.id
