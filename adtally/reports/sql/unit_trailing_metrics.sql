WITH hours AS (
    SELECT DISTINCT unit_id, data_at FROM m1_d_ad_unit_metrics WHERE data_at IS NOT NULL
), earlier AS (
    SELECT hours.*, impression_count, click_count, revenue_sum,
           mart.data_at > hours.data_at - INTERVAL 24 HOUR AS in_last_day,
           mart.data_at <= hours.data_at - INTERVAL 168 HOUR AS in_week_before
    FROM hours
    JOIN m1_d_ad_unit_metrics AS mart
      ON mart.unit_id = hours.unit_id
     AND mart.data_at <= hours.data_at
     AND mart.data_at > hours.data_at - INTERVAL 192 HOUR
)
SELECT unit_id,
       data_at,
       coalesce(sum(impression_count) FILTER (in_last_day), 0)::BIGINT AS impressions_24h,
       coalesce(sum(click_count) FILTER (in_last_day), 0)::BIGINT AS clicks_24h,
       coalesce(sum(revenue_sum) FILTER (in_last_day), 0)::DECIMAL(27, 9) AS revenue_24h,
       coalesce(sum(revenue_sum) FILTER (in_week_before), 0)::DECIMAL(27, 9)
           AS revenue_24h_week_before
FROM earlier
GROUP BY unit_id, data_at
