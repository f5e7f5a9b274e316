WITH states AS (
    SELECT id, updated_at, min(revenue_type) AS revenue_type
    FROM (SELECT * FROM ad_lineitem UNION ALL SELECT * FROM ad_lineitem_staging)
    WHERE id IS NOT NULL AND updated_at IS NOT NULL
    GROUP BY id, updated_at
), starts AS (
    SELECT * FROM states
    WINDOW in_order AS (PARTITION BY id ORDER BY updated_at)
    QUALIFY row_number() OVER in_order = 1
         OR revenue_type IS DISTINCT FROM lag(revenue_type) OVER in_order
)
SELECT id,
       row_number() OVER in_order AS version_no,
       revenue_type,
       updated_at AS valid_from,
       lead(updated_at) OVER in_order AS valid_to,
       lead(updated_at) OVER in_order IS NULL AS is_current
FROM starts
WINDOW in_order AS (PARTITION BY id ORDER BY updated_at)
