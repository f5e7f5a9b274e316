WITH facts AS (
    SELECT 'impression' AS source, * FROM ad_impression
    UNION ALL
    SELECT 'click', * FROM ad_click
), marked AS (
    SELECT *, lag(created_at) OVER (PARTITION BY user_id ORDER BY created_at) AS previous_at
    FROM facts
    WHERE user_id IS NOT NULL AND created_at IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (created_at > previous_at + INTERVAL 30 MINUTE) OVER (
        PARTITION BY user_id ORDER BY created_at
    ) AS session_no
    FROM marked
)
SELECT user_id,
       min(created_at) AS session_start,
       max(created_at) AS session_end,
       count(DISTINCT unit_id) AS unit_count,
       count(*) FILTER (source = 'impression') AS impression_count,
       count(*) FILTER (source = 'click') AS click_count,
       sum(revenue)::DECIMAL(27, 9) AS revenue_sum
FROM numbered
GROUP BY user_id, session_no
