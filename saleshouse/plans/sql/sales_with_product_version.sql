-- sales_with_product_version
SELECT s.*, p.prd_id, p.prd_nm, p.prd_cost, p.prd_line
FROM silver_sales s
LEFT JOIN silver_products p
  ON upper(rtrim(s.sls_prd_key, ' ')) = upper(rtrim(p.prd_sl_key, ' '))
 AND p.prd_start_dt <= s.sls_order_dt
 AND (p.prd_end_dt IS NULL OR p.prd_end_dt >= s.sls_order_dt)
