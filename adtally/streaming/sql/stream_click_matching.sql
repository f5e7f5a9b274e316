SELECT user_id, lineitem_id, unit_id,
       shown.created_at AS impression_at,
       clicked.created_at AS click_at,
       clicked.revenue AS click_revenue
FROM ad_impression AS shown
JOIN ad_click AS clicked USING (user_id, lineitem_id, unit_id)
WHERE clicked.created_at BETWEEN shown.created_at AND shown.created_at + INTERVAL 10 MINUTE
