WITH taken AS (
    SELECT * FROM ad_lineitem_staging
    WHERE updated_at >= TIMESTAMP '2022-09-05 15:00:00' AND updated_at < TIMESTAMP '2022-09-06 15:00:00'
), merged AS (
    SELECT id, min(updated_at) AS updated_at FROM taken GROUP BY id
    UNION ALL
    SELECT id, updated_at FROM ad_lineitem ANTI JOIN taken USING (id)
)
SELECT run_no,
       if(run_no = 1, (SELECT count(DISTINCT id) FROM taken), 0) AS staging_count,
       (
           SELECT count(*) FROM merged
           WHERE updated_at >= TIMESTAMP '2022-09-05 15:00:00'
             AND updated_at < TIMESTAMP '2022-09-06 15:00:00'
       ) AS query_count,
       TIMESTAMP '2022-09-05 15:00:00' AS started_at,
       TIMESTAMP '2022-09-06 15:00:00' AS end_at,
       (SELECT count(*) FROM merged) AS dimension_rows,
       (SELECT count(*) FROM ad_lineitem_staging) - (SELECT count(*) FROM taken) AS staging_rows
FROM (VALUES (1), (2)) AS runs(run_no)
WHERE NOT EXISTS (SELECT 1 FROM taken WHERE id IS NULL)
