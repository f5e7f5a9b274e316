WITH viewers AS (
    SELECT lineitem_id, user_id, count(*) AS frequency
    FROM ad_impression
    WHERE lineitem_id IS NOT NULL AND user_id IS NOT NULL
    GROUP BY ALL
), clickers AS (
    SELECT DISTINCT lineitem_id, user_id, true AS clicked FROM ad_click
)
SELECT lineitem_id,
       frequency,
       count(*) AS user_count,
       (sum(count(*)) OVER (PARTITION BY lineitem_id ORDER BY frequency DESC))::BIGINT
           AS users_at_least,
       count(clicked) AS clicking_users
FROM viewers
LEFT JOIN clickers USING (lineitem_id, user_id)
GROUP BY lineitem_id, frequency
