-- source: feeds
-- Typed raw order lines of the sales feed files with their source file and line number.
SELECT file, line_no, sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt, sls_sales, sls_quantity, sls_price
FROM feed_crm_sales_details
WHERE starts_with(regexp_extract(lower(file), '[^/]*$'), 'sales_details')
