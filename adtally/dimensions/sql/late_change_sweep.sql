WITH latest AS (
    SELECT * FROM ad_lineitem_staging
    SEMI JOIN ad_lineitem_scheduler ON started_at <= updated_at AND updated_at < end_at
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY updated_at DESC, revenue_type, created_at
    ) = 1
), winners AS (
    SELECT * FROM latest
    ANTI JOIN ad_lineitem AS old ON old.id = latest.id AND old.updated_at >= latest.updated_at
)
SELECT * FROM winners
UNION ALL
SELECT * FROM ad_lineitem ANTI JOIN winners USING (id)
