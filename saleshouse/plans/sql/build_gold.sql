-- build_gold
SELECT 'dim_customer_info' AS relation_name, (SELECT count(*) FROM dim_customer_info) AS row_count
UNION ALL SELECT 'dim_product_info', (SELECT count(*) FROM dim_product_info)
UNION ALL SELECT 'fact_sales', (SELECT count(*) FROM fact_sales)
