WITH facts AS (
    SELECT 'impression' AS source, * FROM ad_impression
    UNION ALL
    SELECT 'click', * FROM ad_click
), judged AS (
    SELECT facts.*, ad_lineitem.id IS NULL OR unit.id IS NULL AS is_orphan
    FROM facts
    LEFT JOIN ad_lineitem ON ad_lineitem.id = lineitem_id
    LEFT JOIN unit ON unit.id = unit_id
), fact_days AS (
    SELECT date_trunc('day', created_at - INTERVAL 15 HOUR) + INTERVAL 15 HOUR AS day_start,
           count(*) FILTER (source = 'impression') AS impressions,
           count(*) FILTER (source = 'click') AS clicks,
           sum(revenue) AS amount,
           count(*) FILTER (is_orphan AND source = 'impression') AS lost_impressions,
           count(*) FILTER (is_orphan AND source = 'click') AS lost_clicks,
           sum(revenue) FILTER (is_orphan) AS lost_amount
    FROM judged
    GROUP BY ALL
), mart_days AS (
    SELECT date_trunc('day', data_at - INTERVAL 15 HOUR) + INTERVAL 15 HOUR AS day_start,
           sum(impression_count) AS impressions,
           sum(click_count) AS clicks,
           sum(revenue_sum) AS amount
    FROM m1_d_ad_unit_metrics
    GROUP BY ALL
)
SELECT coalesce(fact_days.day_start, mart_days.day_start) AS day_start,
       coalesce(fact_days.impressions, 0) AS fact_impressions,
       coalesce(fact_days.clicks, 0) AS fact_clicks,
       coalesce(fact_days.amount, 0)::DECIMAL(27, 9) AS fact_revenue,
       coalesce(lost_impressions, 0) AS orphan_impressions,
       coalesce(lost_clicks, 0) AS orphan_clicks,
       coalesce(lost_amount, 0)::DECIMAL(27, 9) AS orphan_revenue,
       coalesce(mart_days.impressions, 0)::BIGINT AS mart_impressions,
       coalesce(mart_days.clicks, 0)::BIGINT AS mart_clicks,
       coalesce(mart_days.amount, 0)::DECIMAL(27, 9) AS mart_revenue,
       fact_impressions = orphan_impressions + mart_impressions
           AND fact_clicks = orphan_clicks + mart_clicks
           AND fact_revenue = orphan_revenue + mart_revenue AS is_consistent
FROM fact_days
FULL JOIN mart_days ON fact_days.day_start IS NOT DISTINCT FROM mart_days.day_start
