WITH winners AS (
    SELECT DISTINCT ON (id) *
    FROM ad_lineitem_change_log
    WHERE id IS NOT NULL AND updated_at IS NOT NULL
    ORDER BY id, updated_at DESC, sequence_no DESC NULLS LAST, is_deleted IS TRUE DESC,
             revenue_type NULLS LAST, created_at NULLS LAST
)
SELECT * FROM ad_lineitem ANTI JOIN winners USING (id)
UNION ALL
SELECT id, revenue_type, created_at, updated_at FROM winners WHERE is_deleted IS NOT TRUE
