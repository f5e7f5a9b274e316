SELECT lineitem_id,
       min(revenue_type) AS revenue_type,
       min(unit_type) AS unit_type,
       unit_id,
       data_at,
       coalesce(sum(impression_count), 0)::BIGINT AS impression_count,
       coalesce(sum(click_count), 0)::BIGINT AS click_count,
       sum(revenue_sum)::DECIMAL(27, 9) AS revenue_sum,
       NULL::TIMESTAMP AS created_at,
       NULL::TIMESTAMP AS updated_at
FROM (SELECT DISTINCT * FROM m1_d_ad_unit_metrics)
GROUP BY data_at, lineitem_id, unit_id
