-- source: feeds, chain
-- Rows of every table along the chain from the feed delivery to the two reports.
SELECT 'bronze' AS layer, 'crm_cust_info' AS table_name, (SELECT count(*) FROM feed_crm_cust_info) AS row_count
UNION ALL
SELECT 'bronze' AS layer, 'crm_prd_info' AS table_name, (SELECT count(*) FROM feed_crm_prd_info) AS row_count
UNION ALL
SELECT 'bronze' AS layer, 'crm_sales_details' AS table_name, (SELECT count(*) FROM feed_crm_sales_details) AS row_count
UNION ALL
SELECT 'bronze' AS layer, 'erp_cust_az12' AS table_name, (SELECT count(*) FROM feed_erp_cust_az12) AS row_count
UNION ALL
SELECT 'bronze' AS layer, 'erp_loc_a101' AS table_name, (SELECT count(*) FROM feed_erp_loc_a101) AS row_count
UNION ALL
SELECT 'bronze' AS layer, 'erp_px_cat_g1v2' AS table_name, (SELECT count(*) FROM feed_erp_px_cat_g1v2) AS row_count
UNION ALL
SELECT 'silver', 'crm_cust_info', (SELECT count(*) FROM silver_customers)
UNION ALL
SELECT 'silver', 'crm_prd_info', (SELECT count(*) FROM silver_products)
UNION ALL
SELECT 'silver', 'crm_sales_details', (SELECT count(*) FROM silver_sales)
UNION ALL
SELECT 'silver', 'erp_cust_az12', (SELECT count(*) FROM silver_demographics)
UNION ALL
SELECT 'silver', 'erp_loc_a101', (SELECT count(*) FROM silver_locations)
UNION ALL
SELECT 'silver', 'erp_px_cat_g1v2', (SELECT count(*) FROM silver_categories)
UNION ALL
SELECT 'gold', 'dim_customer_info', (SELECT count(*) FROM dim_customer_info)
UNION ALL
SELECT 'gold', 'dim_product_info', (SELECT count(*) FROM dim_product_info)
UNION ALL
SELECT 'gold', 'fact_sales', (SELECT count(*) FROM fact_sales)
UNION ALL
SELECT 'report', 'customer_report', (SELECT count(*) FROM customer_metrics)
UNION ALL
SELECT 'report', 'product_report', (SELECT count(*) FROM product_metrics)
