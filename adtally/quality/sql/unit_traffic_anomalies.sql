WITH counts AS (
    SELECT unit_id, date_trunc('hour', created_at) AS data_at, count(*) AS impressions
    FROM ad_impression
    WHERE unit_id IS NOT NULL
    GROUP BY ALL
), calendar AS (
    SELECT unit_id, unnest(
        range(TIMESTAMP '2022-09-01 15:00:00', TIMESTAMP '2022-09-15 15:00:00', INTERVAL 1 HOUR)
    ) AS data_at
    FROM (SELECT DISTINCT unit_id FROM counts)
), levels AS (
    SELECT unit_id,
           data_at,
           coalesce(counts.impressions, 0) AS impressions,
           (median(coalesce(counts.impressions, 0)) OVER (
               PARTITION BY unit_id, hour(data_at) ORDER BY data_at
               ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
           ))::BIGINT AS usual_impressions
    FROM calendar
    LEFT JOIN counts USING (unit_id, data_at)
)
SELECT *, if(impressions > usual_impressions, 'spike', 'drop') AS anomaly
FROM levels
WHERE data_at >= TIMESTAMP '2022-09-08 15:00:00'
  AND (impressions >= 3 * usual_impressions + 10 OR usual_impressions >= 3 * impressions + 10)
