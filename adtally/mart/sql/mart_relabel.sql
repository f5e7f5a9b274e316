SELECT mart.* REPLACE (
    if(ad_lineitem.id IS NULL, mart.revenue_type, ad_lineitem.revenue_type) AS revenue_type,
    if(unit.id IS NULL, mart.unit_type, unit.unit_type) AS unit_type
)
FROM m1_d_ad_unit_metrics AS mart
LEFT JOIN ad_lineitem ON ad_lineitem.id = lineitem_id
LEFT JOIN unit ON unit.id = unit_id
