SELECT * FROM ad_lineitem_staging
WHERE id IS NOT NULL AND updated_at IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY updated_at, revenue_type, created_at
) = 1
