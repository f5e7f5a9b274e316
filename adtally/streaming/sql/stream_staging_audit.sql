SELECT staging_table,
       date_trunc('hour', updated_at) AS started_at,
       count(*) AS staged_rows,
       count(DISTINCT id) AS staging_count,
       count(*) - count(id) AS null_id_rows
FROM (
    SELECT 'ad_lineitem_staging' AS staging_table, id, updated_at FROM ad_lineitem_staging
    UNION ALL
    SELECT 'unit_staging', id, updated_at FROM unit_staging
)
GROUP BY ALL
