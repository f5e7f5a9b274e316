WITH attributed AS (
    SELECT *, (
        SELECT max(shown.created_at) FROM ad_impression AS shown
        WHERE shown.user_id = ad_click.user_id
          AND shown.lineitem_id = ad_click.lineitem_id
          AND shown.unit_id = ad_click.unit_id
          AND shown.created_at BETWEEN ad_click.created_at - INTERVAL 1 HOUR AND ad_click.created_at
    ) AS impression_at
    FROM ad_click
)
SELECT *, epoch_us(created_at) - epoch_us(impression_at) AS delay_micros FROM attributed
