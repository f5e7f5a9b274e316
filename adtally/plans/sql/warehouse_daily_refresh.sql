WITH facts AS (
    SELECT 'impression' AS source, * FROM ad_impression
    UNION ALL
    SELECT 'click', * FROM ad_click
), staged AS (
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
), winners AS (
    SELECT * FROM states
    QUALIFY row_number() OVER (PARTITION BY destination, id, run ORDER BY updated_at, type_name) = 1
), lineitems AS (
    SELECT id, run, type_name AS revenue_type FROM winners WHERE destination = 'ad_lineitem'
), units AS (
    SELECT id, run, type_name AS unit_type FROM winners WHERE destination = 'unit'
)
SELECT lineitem_id, revenue_type, unit_type, unit_id,
       date_trunc('hour', facts.created_at) AS data_at,
       count(*) FILTER (source = 'impression') AS impression_count,
       count(*) FILTER (source = 'click') AS click_count,
       sum(revenue)::DECIMAL(27, 9) AS revenue_sum
FROM facts
ASOF JOIN lineitems ON lineitems.id = lineitem_id AND facts.created_at >= lineitems.run
ASOF JOIN units ON units.id = unit_id AND facts.created_at >= units.run
WHERE facts.created_at >= TIMESTAMP '2022-09-01 15:00:00'
  AND facts.created_at < TIMESTAMP '2022-09-15 15:00:00'
GROUP BY ALL
