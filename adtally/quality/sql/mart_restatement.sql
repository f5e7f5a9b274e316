WITH facts AS (
    SELECT 1 AS shown, 0 AS clicked, * FROM ad_impression
    UNION ALL
    SELECT 0, 1, * FROM ad_click
), both_states AS (
    SELECT true AS is_old, data_at, lineitem_id, impression_count, click_count, revenue_sum
    FROM m1_d_ad_unit_metrics
    UNION ALL
    SELECT false, created_at, lineitem_id, shown, clicked, revenue
    FROM facts
    WHERE lineitem_id IN (SELECT id FROM ad_lineitem) AND unit_id IN (SELECT id FROM unit)
), totals AS (
    SELECT date_trunc('day', data_at - INTERVAL 15 HOUR) + INTERVAL 15 HOUR AS day_start,
           lineitem_id,
           coalesce(sum(impression_count) FILTER (is_old), 0)::BIGINT AS old_impressions,
           coalesce(sum(click_count) FILTER (is_old), 0)::BIGINT AS old_clicks,
           coalesce(sum(revenue_sum) FILTER (is_old), 0)::DECIMAL(27, 9) AS old_revenue,
           coalesce(sum(impression_count) FILTER (NOT is_old), 0)::BIGINT AS new_impressions,
           coalesce(sum(click_count) FILTER (NOT is_old), 0)::BIGINT AS new_clicks,
           coalesce(sum(revenue_sum) FILTER (NOT is_old), 0)::DECIMAL(27, 9) AS new_revenue
    FROM both_states
    WHERE data_at >= TIMESTAMP '2022-09-01 15:00:00' AND data_at < TIMESTAMP '2022-09-15 15:00:00'
    GROUP BY ALL
)
SELECT *, (new_revenue - old_revenue)::DECIMAL(27, 9) AS revenue_change
FROM totals
WHERE old_impressions <> new_impressions OR old_clicks <> new_clicks OR old_revenue <> new_revenue
