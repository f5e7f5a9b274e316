WITH staged AS (
    SELECT *, greatest(
        date_trunc('day', updated_at - INTERVAL 15 HOUR) + INTERVAL 15 HOUR,
        TIMESTAMP '2022-09-01 15:00:00'
    ) AS run
    FROM (
        SELECT 'ad_lineitem', * FROM ad_lineitem_staging
        UNION ALL
        SELECT 'unit', * FROM unit_staging
    ) AS changes(destination, id, type_name, created_at, updated_at)
    WHERE updated_at < TIMESTAMP '2022-09-15 15:00:00'
), states AS (
    SELECT * FROM staged
    WHERE NOT EXISTS (
        SELECT 1 FROM staged AS faulty
        WHERE faulty.id IS NULL
          AND faulty.run = staged.run
          AND faulty.destination IN ('ad_lineitem', staged.destination)
    )
    UNION ALL
    SELECT 'ad_lineitem', *, TIMESTAMP '0001-01-01' FROM ad_lineitem
    UNION ALL
    SELECT 'unit', *, TIMESTAMP '0001-01-01' FROM unit
)
SELECT * EXCLUDE (run) FROM states
QUALIFY row_number() OVER (
    PARTITION BY destination, id ORDER BY run DESC, updated_at, type_name, created_at
) = 1
