WITH judged AS (
    SELECT *, coalesce(
        user_id IS NOT NULL AND lineitem_id IS NOT NULL AND unit_id IS NOT NULL
            AND created_at <= lag(created_at) OVER same_ad + INTERVAL 10 SECOND,
        false
    ) AS repeats
    FROM ad_click
    WHERE created_at IS NOT NULL
    WINDOW same_ad AS (
        PARTITION BY user_id, lineitem_id, unit_id ORDER BY created_at, revenue DESC NULLS LAST
    )
)
SELECT date_trunc('day', created_at - INTERVAL 15 HOUR) + INTERVAL 15 HOUR AS day_start,
       lineitem_id,
       count(*) AS gross_clicks,
       count(*) FILTER (NOT repeats) AS net_clicks,
       coalesce(sum(revenue), 0)::DECIMAL(27, 9) AS gross_revenue,
       coalesce(sum(revenue) FILTER (NOT repeats), 0)::DECIMAL(27, 9) AS net_revenue
FROM judged
GROUP BY ALL
