WITH winners AS (
    SELECT * FROM ad_lineitem_staging
    WHERE id IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY id) = 1
)
SELECT * FROM winners
UNION ALL
SELECT * FROM ad_lineitem ANTI JOIN winners USING (id)
