-- bronze_profile
SELECT 'crm_cust_info' AS table_name, 'cst_id' AS column_name, count(*) AS row_count, count(*) - count(cst_id) AS null_count, CAST(0 AS BIGINT) AS blank_count, count(DISTINCT cst_id) AS distinct_count FROM crm_cust_info
UNION ALL
SELECT 'crm_cust_info' AS table_name, 'cst_key' AS column_name, count(*) AS row_count, count(*) - count(cst_key) AS null_count, CAST(count(*) FILTER (WHERE trim(cst_key, ' ') = '') AS BIGINT) AS blank_count, count(DISTINCT cst_key) AS distinct_count FROM crm_cust_info
UNION ALL
SELECT 'crm_cust_info' AS table_name, 'cst_firstname' AS column_name, count(*) AS row_count, count(*) - count(cst_firstname) AS null_count, CAST(count(*) FILTER (WHERE trim(cst_firstname, ' ') = '') AS BIGINT) AS blank_count, count(DISTINCT cst_firstname) AS distinct_count FROM crm_cust_info
UNION ALL
SELECT 'crm_cust_info' AS table_name, 'cst_lastname' AS column_name, count(*) AS row_count, count(*) - count(cst_lastname) AS null_count, CAST(count(*) FILTER (WHERE trim(cst_lastname, ' ') = '') AS BIGINT) AS blank_count, count(DISTINCT cst_lastname) AS distinct_count FROM crm_cust_info
UNION ALL
SELECT 'crm_cust_info' AS table_name, 'cst_marital_status' AS column_name, count(*) AS row_count, count(*) - count(cst_marital_status) AS null_count, CAST(count(*) FILTER (WHERE trim(cst_marital_status, ' ') = '') AS BIGINT) AS blank_count, count(DISTINCT cst_marital_status) AS distinct_count FROM crm_cust_info
UNION ALL
SELECT 'crm_cust_info' AS table_name, 'cst_gndr' AS column_name, count(*) AS row_count, count(*) - count(cst_gndr) AS null_count, CAST(count(*) FILTER (WHERE trim(cst_gndr, ' ') = '') AS BIGINT) AS blank_count, count(DISTINCT cst_gndr) AS distinct_count FROM crm_cust_info
UNION ALL
SELECT 'crm_cust_info' AS table_name, 'cst_create_date' AS column_name, count(*) AS row_count, count(*) - count(cst_create_date) AS null_count, CAST(0 AS BIGINT) AS blank_count, count(DISTINCT cst_create_date) AS distinct_count FROM crm_cust_info
UNION ALL
SELECT 'crm_prd_info' AS table_name, 'prd_id' AS column_name, count(*) AS row_count, count(*) - count(prd_id) AS null_count, CAST(0 AS BIGINT) AS blank_count, count(DISTINCT prd_id) AS distinct_count FROM crm_prd_info
UNION ALL
SELECT 'crm_prd_info' AS table_name, 'prd_key' AS column_name, count(*) AS row_count, count(*) - count(prd_key) AS null_count, CAST(count(*) FILTER (WHERE trim(prd_key, ' ') = '') AS BIGINT) AS blank_count, count(DISTINCT prd_key) AS distinct_count FROM crm_prd_info
UNION ALL
SELECT 'crm_prd_info' AS table_name, 'prd_nm' AS column_name, count(*) AS row_count, count(*) - count(prd_nm) AS null_count, CAST(count(*) FILTER (WHERE trim(prd_nm, ' ') = '') AS BIGINT) AS blank_count, count(DISTINCT prd_nm) AS distinct_count FROM crm_prd_info
UNION ALL
SELECT 'crm_prd_info' AS table_name, 'prd_cost' AS column_name, count(*) AS row_count, count(*) - count(prd_cost) AS null_count, CAST(0 AS BIGINT) AS blank_count, count(DISTINCT prd_cost) AS distinct_count FROM crm_prd_info
UNION ALL
SELECT 'crm_prd_info' AS table_name, 'prd_line' AS column_name, count(*) AS row_count, count(*) - count(prd_line) AS null_count, CAST(count(*) FILTER (WHERE trim(prd_line, ' ') = '') AS BIGINT) AS blank_count, count(DISTINCT prd_line) AS distinct_count FROM crm_prd_info
UNION ALL
SELECT 'crm_prd_info' AS table_name, 'prd_start_dt' AS column_name, count(*) AS row_count, count(*) - count(prd_start_dt) AS null_count, CAST(0 AS BIGINT) AS blank_count, count(DISTINCT prd_start_dt) AS distinct_count FROM crm_prd_info
UNION ALL
SELECT 'crm_prd_info' AS table_name, 'prd_end_dt' AS column_name, count(*) AS row_count, count(*) - count(prd_end_dt) AS null_count, CAST(0 AS BIGINT) AS blank_count, count(DISTINCT prd_end_dt) AS distinct_count FROM crm_prd_info
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_ord_num' AS column_name, count(*) AS row_count, count(*) - count(sls_ord_num) AS null_count, CAST(count(*) FILTER (WHERE trim(sls_ord_num, ' ') = '') AS BIGINT) AS blank_count, count(DISTINCT sls_ord_num) AS distinct_count FROM crm_sales_details
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_prd_key' AS column_name, count(*) AS row_count, count(*) - count(sls_prd_key) AS null_count, CAST(count(*) FILTER (WHERE trim(sls_prd_key, ' ') = '') AS BIGINT) AS blank_count, count(DISTINCT sls_prd_key) AS distinct_count FROM crm_sales_details
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_cust_id' AS column_name, count(*) AS row_count, count(*) - count(sls_cust_id) AS null_count, CAST(0 AS BIGINT) AS blank_count, count(DISTINCT sls_cust_id) AS distinct_count FROM crm_sales_details
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_order_dt' AS column_name, count(*) AS row_count, count(*) - count(sls_order_dt) AS null_count, CAST(0 AS BIGINT) AS blank_count, count(DISTINCT sls_order_dt) AS distinct_count FROM crm_sales_details
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_ship_dt' AS column_name, count(*) AS row_count, count(*) - count(sls_ship_dt) AS null_count, CAST(0 AS BIGINT) AS blank_count, count(DISTINCT sls_ship_dt) AS distinct_count FROM crm_sales_details
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_due_dt' AS column_name, count(*) AS row_count, count(*) - count(sls_due_dt) AS null_count, CAST(0 AS BIGINT) AS blank_count, count(DISTINCT sls_due_dt) AS distinct_count FROM crm_sales_details
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_sales' AS column_name, count(*) AS row_count, count(*) - count(sls_sales) AS null_count, CAST(0 AS BIGINT) AS blank_count, count(DISTINCT sls_sales) AS distinct_count FROM crm_sales_details
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_quantity' AS column_name, count(*) AS row_count, count(*) - count(sls_quantity) AS null_count, CAST(0 AS BIGINT) AS blank_count, count(DISTINCT sls_quantity) AS distinct_count FROM crm_sales_details
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_price' AS column_name, count(*) AS row_count, count(*) - count(sls_price) AS null_count, CAST(0 AS BIGINT) AS blank_count, count(DISTINCT sls_price) AS distinct_count FROM crm_sales_details
UNION ALL
SELECT 'erp_cust_az12' AS table_name, 'cid' AS column_name, count(*) AS row_count, count(*) - count(cid) AS null_count, CAST(count(*) FILTER (WHERE trim(cid, ' ') = '') AS BIGINT) AS blank_count, count(DISTINCT cid) AS distinct_count FROM erp_cust_az12
UNION ALL
SELECT 'erp_cust_az12' AS table_name, 'bdate' AS column_name, count(*) AS row_count, count(*) - count(bdate) AS null_count, CAST(0 AS BIGINT) AS blank_count, count(DISTINCT bdate) AS distinct_count FROM erp_cust_az12
UNION ALL
SELECT 'erp_cust_az12' AS table_name, 'gen' AS column_name, count(*) AS row_count, count(*) - count(gen) AS null_count, CAST(count(*) FILTER (WHERE trim(gen, ' ') = '') AS BIGINT) AS blank_count, count(DISTINCT gen) AS distinct_count FROM erp_cust_az12
UNION ALL
SELECT 'erp_loc_a101' AS table_name, 'cid' AS column_name, count(*) AS row_count, count(*) - count(cid) AS null_count, CAST(count(*) FILTER (WHERE trim(cid, ' ') = '') AS BIGINT) AS blank_count, count(DISTINCT cid) AS distinct_count FROM erp_loc_a101
UNION ALL
SELECT 'erp_loc_a101' AS table_name, 'cntry' AS column_name, count(*) AS row_count, count(*) - count(cntry) AS null_count, CAST(count(*) FILTER (WHERE trim(cntry, ' ') = '') AS BIGINT) AS blank_count, count(DISTINCT cntry) AS distinct_count FROM erp_loc_a101
UNION ALL
SELECT 'erp_px_cat_g1v2' AS table_name, 'id' AS column_name, count(*) AS row_count, count(*) - count(id) AS null_count, CAST(count(*) FILTER (WHERE trim(id, ' ') = '') AS BIGINT) AS blank_count, count(DISTINCT id) AS distinct_count FROM erp_px_cat_g1v2
UNION ALL
SELECT 'erp_px_cat_g1v2' AS table_name, 'cat' AS column_name, count(*) AS row_count, count(*) - count(cat) AS null_count, CAST(count(*) FILTER (WHERE trim(cat, ' ') = '') AS BIGINT) AS blank_count, count(DISTINCT cat) AS distinct_count FROM erp_px_cat_g1v2
UNION ALL
SELECT 'erp_px_cat_g1v2' AS table_name, 'subcat' AS column_name, count(*) AS row_count, count(*) - count(subcat) AS null_count, CAST(count(*) FILTER (WHERE trim(subcat, ' ') = '') AS BIGINT) AS blank_count, count(DISTINCT subcat) AS distinct_count FROM erp_px_cat_g1v2
UNION ALL
SELECT 'erp_px_cat_g1v2' AS table_name, 'maintenance' AS column_name, count(*) AS row_count, count(*) - count(maintenance) AS null_count, CAST(count(*) FILTER (WHERE trim(maintenance, ' ') = '') AS BIGINT) AS blank_count, count(DISTINCT maintenance) AS distinct_count FROM erp_px_cat_g1v2
