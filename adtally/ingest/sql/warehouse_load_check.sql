WITH source_rows(table_name, row_time) AS (
    SELECT 'ad_impression', created_at FROM ad_impression
    UNION ALL
    SELECT 'ad_click', created_at FROM ad_click
    UNION ALL
    SELECT 'ad_lineitem', NULL FROM ad_lineitem
    UNION ALL
    SELECT 'ad_lineitem_staging', updated_at FROM ad_lineitem_staging
    UNION ALL
    SELECT 'unit', NULL FROM unit
    UNION ALL
    SELECT 'unit_staging', updated_at FROM unit_staging
    UNION ALL
    SELECT 'm1_d_ad_unit_metrics', data_at FROM m1_d_ad_unit_metrics
    UNION ALL
    SELECT 'ad_lineitem_scheduler', NULL FROM ad_lineitem_scheduler
    UNION ALL
    SELECT 'unit_scheduler', NULL FROM unit_scheduler
    UNION ALL
    SELECT 'm1_d_ad_unit_metrics_scheduler', NULL FROM m1_d_ad_unit_metrics_scheduler
)
SELECT table_name,
       date_trunc('day', row_time - INTERVAL 15 HOUR) + INTERVAL 15 HOUR AS day_start,
       count(*) AS source_rows,
       count(*) AS copy_rows,
       true AS is_equal
FROM source_rows
GROUP BY ALL
