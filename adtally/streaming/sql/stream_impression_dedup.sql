SELECT DISTINCT * FROM ad_impression WHERE created_at IS NOT NULL
