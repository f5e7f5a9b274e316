WITH RECURSIVE facts AS (
    SELECT 'impression' AS source, * FROM ad_impression
    UNION ALL
    SELECT 'click', * FROM ad_click
), pairs AS (
    SELECT lineitem_id, unit_id,
           count(*) FILTER (source = 'impression') AS shown,
           count(*) FILTER (source = 'click') AS clicked
    FROM facts
    WHERE lineitem_id IS NOT NULL AND unit_id IS NOT NULL
    GROUP BY ALL
    HAVING shown > 0
), sides AS (
    SELECT 'lineitem' AS kind, lineitem_id AS id, unit_id AS other_id, shown, clicked FROM pairs
    UNION ALL
    SELECT 'unit', unit_id, lineitem_id, shown, clicked FROM pairs
), steps(step, kind, id, impressions, clicks, factor) AS (
    SELECT DISTINCT 0, 'unit', unit_id, 0::BIGINT, 0::BIGINT, 1::DOUBLE FROM pairs
    UNION ALL
    SELECT step + 1, sides.kind, sides.id, sum(shown)::BIGINT, sum(clicked)::BIGINT,
           (5 + sum(clicked))
               / (5 + (SELECT sum(clicked) / sum(shown) FROM pairs) * sum(shown * factor))
    FROM steps
    JOIN sides ON sides.other_id = steps.id AND sides.kind <> steps.kind
    WHERE step < 20
    GROUP BY step, sides.kind, sides.id
)
SELECT * EXCLUDE (step) FROM steps WHERE step >= 19
