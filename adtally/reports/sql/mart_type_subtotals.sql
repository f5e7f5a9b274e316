WITH dated AS (
    SELECT *, date_trunc('day', data_at - INTERVAL 15 HOUR) + INTERVAL 15 HOUR AS day_start
    FROM m1_d_ad_unit_metrics
    WHERE data_at IS NOT NULL
)
SELECT grouping(day_start, revenue_type, unit_type)::INTEGER AS total_level,
       day_start,
       revenue_type,
       unit_type,
       coalesce(sum(impression_count), 0)::BIGINT AS impressions,
       coalesce(sum(click_count), 0)::BIGINT AS clicks,
       coalesce(sum(revenue_sum), 0)::DECIMAL(27, 9) AS revenue,
       count(DISTINCT lineitem_id) AS lineitem_count
FROM dated
GROUP BY CUBE (day_start, revenue_type, unit_type)
HAVING count(*) > 0
