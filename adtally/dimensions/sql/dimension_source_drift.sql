WITH changes AS (
    SELECT * FROM ad_lineitem_staging WHERE id IS NOT NULL AND updated_at IS NOT NULL
), latest AS (
    SELECT * FROM changes
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, revenue_type) = 1
)
SELECT id,
       changes.revenue_type AS merged_revenue_type,
       changes.updated_at AS merged_updated_at,
       latest.revenue_type AS source_revenue_type,
       latest.updated_at AS source_updated_at
FROM changes
JOIN latest USING (id)
WHERE changes.updated_at >= date_trunc('hour', latest.updated_at)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY changes.updated_at, changes.revenue_type) = 1
    AND changes.revenue_type IS DISTINCT FROM latest.revenue_type
