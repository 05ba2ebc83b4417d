-- unmatched_product_categories
SELECT min(product_category_id) AS product_category_id, count(*) AS product_count
FROM dim_product_info d
WHERE NOT EXISTS (
  SELECT 1 FROM erp_px_cat_g1v2 c WHERE upper(rtrim(c.id, ' ')) = upper(rtrim(d.product_category_id, ' '))
)
GROUP BY upper(rtrim(product_category_id, ' '))
