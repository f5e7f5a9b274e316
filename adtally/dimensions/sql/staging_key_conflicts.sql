WITH staged AS (
    SELECT 'ad_lineitem_staging' AS staging_table, id, updated_at,
           {'label': revenue_type, 'created_at': created_at} AS content
    FROM ad_lineitem_staging
    UNION ALL
    SELECT 'unit_staging', id, updated_at, {'label': unit_type, 'created_at': created_at}
    FROM unit_staging
), marked AS (
    SELECT *, count(DISTINCT content) OVER (PARTITION BY staging_table, id, updated_at) AS variants
    FROM staged
)
SELECT staging_table,
       id,
       count(*) AS row_count,
       count(DISTINCT (updated_at, content)) AS distinct_rows,
       count(DISTINCT updated_at) FILTER (variants > 1) AS tied_times,
       min(updated_at) AS first_updated_at,
       max(updated_at) AS last_updated_at
FROM marked
GROUP BY staging_table, id
HAVING id IS NULL OR count(*) > 1
