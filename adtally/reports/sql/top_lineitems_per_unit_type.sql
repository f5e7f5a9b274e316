WITH earnings AS (
    SELECT date_trunc('day', data_at - INTERVAL 15 HOUR) + INTERVAL 15 HOUR AS day_start,
           unit_type,
           lineitem_id,
           coalesce(sum(revenue_sum), 0)::DECIMAL(27, 9) AS revenue
    FROM m1_d_ad_unit_metrics
    WHERE data_at IS NOT NULL AND lineitem_id IS NOT NULL
    GROUP BY ALL
)
SELECT day_start,
       unit_type,
       (row_number() OVER (market ORDER BY revenue DESC, lineitem_id))::INTEGER AS revenue_rank,
       lineitem_id,
       revenue,
       revenue::DOUBLE / nullif(sum(revenue) OVER market, 0)::DOUBLE AS revenue_share
FROM earnings
WINDOW market AS (PARTITION BY day_start, unit_type)
QUALIFY revenue_rank <= 10
