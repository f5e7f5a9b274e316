WITH facts AS (
    SELECT 'impression' AS source, * FROM ad_impression
    UNION ALL
    SELECT 'click', * FROM ad_click
), judged AS (
    SELECT *,
           CASE
               WHEN lineitem_id IS NULL THEN 'no_id'
               WHEN lineitem_id IN (SELECT id FROM ad_lineitem) THEN 'known'
               WHEN lineitem_id IN (SELECT id FROM ad_lineitem_staging) THEN 'staged'
               ELSE 'unknown'
           END AS lineitem_status,
           CASE
               WHEN unit_id IS NULL THEN 'no_id'
               WHEN unit_id IN (SELECT id FROM unit) THEN 'known'
               WHEN unit_id IN (SELECT id FROM unit_staging) THEN 'staged'
               ELSE 'unknown'
           END AS unit_status
    FROM facts
)
SELECT * FROM judged WHERE lineitem_status <> 'known' OR unit_status <> 'known'
