WITH facts AS (
    SELECT 'impression' AS source, * FROM ad_impression
    UNION ALL
    SELECT 'click', * FROM ad_click
), numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY source, user_id, lineitem_id, unit_id, revenue, created_at
    ) AS copy_no
    FROM facts
)
SELECT source,
       date_trunc('day', created_at - INTERVAL 15 HOUR) + INTERVAL 15 HOUR AS day_start,
       lineitem_id,
       count(*) AS row_count,
       count(*) FILTER (copy_no > 1) AS surplus_rows,
       coalesce(sum(numbered.revenue), 0)::DECIMAL(27, 9) AS revenue,
       coalesce(sum(numbered.revenue) FILTER (copy_no > 1), 0)::DECIMAL(27, 9) AS surplus_revenue
FROM numbered
GROUP BY source, day_start, lineitem_id
HAVING max(copy_no) > 1
