WITH facts AS (
    SELECT *, date_trunc('hour', created_at) AS data_at
    FROM (
        SELECT 'impression' AS source, * FROM ad_impression_feed
        UNION ALL
        SELECT 'click', * FROM ad_click_feed
    )
    WHERE created_at IS NOT NULL AND arrived_at IS NOT NULL
), firsts AS (
    SELECT DISTINCT created_at, min(arrived_at) OVER (ORDER BY created_at DESC) AS published_at
    FROM facts
), hours AS (
    SELECT data_at, wait_seconds, published_at
    FROM (SELECT DISTINCT data_at, unnest([0, 900, 3600, 21600, 86400]) AS wait_seconds FROM facts)
    ASOF LEFT JOIN firsts ON data_at + to_seconds(3600 + wait_seconds) <= created_at
)
SELECT data_at, wait_seconds, published_at,
       count(*) FILTER (source = 'impression') AS impression_count,
       count(*) FILTER (source = 'click') AS click_count,
       count(*) FILTER (source = 'impression' AND arrived_at > published_at) AS late_impressions,
       count(*) FILTER (source = 'click' AND arrived_at > published_at) AS late_clicks,
       coalesce(sum(revenue) FILTER (arrived_at > published_at), 0)::DECIMAL(27, 9) AS late_revenue
FROM facts JOIN hours USING (data_at)
GROUP BY ALL
