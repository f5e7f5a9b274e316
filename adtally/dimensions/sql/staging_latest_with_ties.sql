SELECT *, count(*) OVER (PARTITION BY id, updated_at) AS tied_rows
FROM ad_lineitem_staging
WHERE id IS NOT NULL
QUALIFY updated_at = max(updated_at) OVER (PARTITION BY id)
