WITH facts AS (
    SELECT 'impression' AS source, * FROM ad_impression
    UNION ALL
    SELECT 'click', * FROM ad_click
), expected AS (
    SELECT date_trunc('hour', created_at) AS data_at, lineitem_id, unit_id,
           count(*) FILTER (source = 'impression') AS impressions,
           count(*) FILTER (source = 'click') AS clicks,
           coalesce(sum(revenue), 0) AS amount
    FROM facts
    WHERE lineitem_id IN (SELECT id FROM ad_lineitem) AND unit_id IN (SELECT id FROM unit)
    GROUP BY ALL
), kept AS (
    SELECT data_at, lineitem_id, unit_id,
           count(*) AS copies,
           coalesce(sum(impression_count), 0) AS impressions,
           coalesce(sum(click_count), 0) AS clicks,
           coalesce(sum(revenue_sum), 0) AS amount
    FROM m1_d_ad_unit_metrics
    GROUP BY ALL
), compared AS (
    SELECT data_at, lineitem_id, unit_id,
           CASE
               WHEN copies IS NULL THEN 'missing'
               WHEN expected.amount IS NULL THEN 'extra'
               WHEN copies > 1 THEN 'repeated'
               WHEN kept.impressions <> expected.impressions
                 OR kept.clicks <> expected.clicks
                 OR kept.amount <> expected.amount THEN 'different'
           END AS status,
           coalesce(copies, 0) AS stored_rows,
           coalesce(kept.impressions, 0)::BIGINT AS stored_impressions,
           coalesce(kept.clicks, 0)::BIGINT AS stored_clicks,
           coalesce(kept.amount, 0)::DECIMAL(27, 9) AS stored_revenue,
           coalesce(expected.impressions, 0) AS expected_impressions,
           coalesce(expected.clicks, 0) AS expected_clicks,
           coalesce(expected.amount, 0)::DECIMAL(27, 9) AS expected_revenue
    FROM expected
    FULL JOIN kept USING (data_at, lineitem_id, unit_id)
)
SELECT * FROM compared
SEMI JOIN m1_d_ad_unit_metrics_scheduler ON started_at <= data_at AND data_at < end_at
WHERE status IS NOT NULL
