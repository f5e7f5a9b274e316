WITH days AS (
    SELECT date_trunc('day', data_at - INTERVAL 15 HOUR) + INTERVAL 15 HOUR AS day_start,
           lineitem_id,
           coalesce(sum(impression_count), 0)::BIGINT AS impressions,
           coalesce(sum(click_count), 0)::BIGINT AS clicks,
           coalesce(sum(revenue_sum), 0)::DECIMAL(27, 9) AS revenue,
           count(DISTINCT unit_id) AS unit_count
    FROM m1_d_ad_unit_metrics
    WHERE data_at IS NOT NULL AND lineitem_id IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       clicks / nullif(impressions, 0) AS click_rate,
       1000 * (revenue::DOUBLE / nullif(impressions, 0)) AS revenue_per_thousand,
       revenue::DOUBLE / nullif(clicks, 0) AS revenue_per_click,
       (sum(revenue) OVER (PARTITION BY lineitem_id ORDER BY day_start))::DECIMAL(27, 9)
           AS revenue_to_date
FROM days
