WITH counts(table_name, rows_read, rows_rejected) AS (
    SELECT 'ad_impression', count(*), count(*) FILTER (length(user_id) > 32)
    FROM ad_impression
    UNION ALL
    SELECT 'ad_click', count(*), count(*) FILTER (length(user_id) > 32)
    FROM ad_click
    UNION ALL
    SELECT 'ad_lineitem', count(*), count(*) FILTER (length(revenue_type) > 16)
    FROM ad_lineitem
    UNION ALL
    SELECT 'ad_lineitem_staging', count(*), count(*) FILTER (length(revenue_type) > 16)
    FROM ad_lineitem_staging
    UNION ALL
    SELECT 'unit', count(*), count(*) FILTER (length(unit_type) > 16)
    FROM unit
    UNION ALL
    SELECT 'unit_staging', count(*), count(*) FILTER (length(unit_type) > 16)
    FROM unit_staging
    UNION ALL
    SELECT 'm1_d_ad_unit_metrics', count(*),
           count(*) FILTER (length(revenue_type) > 16 OR length(unit_type) > 16)
    FROM m1_d_ad_unit_metrics
    UNION ALL
    SELECT 'ad_lineitem_scheduler', count(*), 0 FROM ad_lineitem_scheduler
    UNION ALL
    SELECT 'unit_scheduler', count(*), 0 FROM unit_scheduler
    UNION ALL
    SELECT 'm1_d_ad_unit_metrics_scheduler', count(*), 0 FROM m1_d_ad_unit_metrics_scheduler
)
SELECT *, rows_read - rows_rejected AS rows_stored FROM counts
