SELECT date_trunc('hour', shown.created_at) AS data_at,
       unit_type,
       count(*) AS impression_count,
       count(DISTINCT user_id) AS user_count
FROM ad_impression AS shown
JOIN unit ON unit.id = unit_id
WHERE shown.created_at >= TIMESTAMP '2022-09-01 15:00:00'
  AND shown.created_at < TIMESTAMP '2022-09-15 15:00:00'
GROUP BY ALL
