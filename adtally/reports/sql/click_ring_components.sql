WITH RECURSIVE links AS (
    SELECT DISTINCT user_id, unit_id
    FROM ad_click
    WHERE user_id IS NOT NULL AND unit_id IS NOT NULL
    GROUP BY user_id, unit_id, date_trunc('hour', created_at)
    HAVING count(DISTINCT created_at) >= 4
), reachable(unit_id, origin) AS (
    SELECT unit_id, unit_id FROM links
    UNION
    SELECT onward.unit_id, origin
    FROM reachable
    JOIN links ON links.unit_id = reachable.unit_id
    JOIN links AS onward ON onward.user_id = links.user_id
), members AS (
    SELECT user_id, unit_id, min(origin) AS ring_id
    FROM links
    JOIN reachable USING (unit_id)
    GROUP BY user_id, unit_id
)
SELECT *,
       count(DISTINCT user_id) OVER (PARTITION BY ring_id) AS ring_users,
       count(DISTINCT unit_id) OVER (PARTITION BY ring_id) AS ring_units
FROM members
