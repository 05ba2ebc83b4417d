-- strict_sales_date_check
SELECT b.sls_ord_num, b.sls_prd_key, CAST(b.sls_cust_id AS BIGINT) AS sls_cust_id, b.sls_order_dt,
       b.sls_ship_dt, b.sls_due_dt, b.sls_sales, b.sls_quantity, b.sls_price, f.field
FROM crm_sales_details b
CROSS JOIN (VALUES ('sls_order_dt'), ('sls_ship_dt'), ('sls_due_dt')) f(field)
WHERE (f.field = 'sls_order_dt' AND b.sls_order_dt IS NOT NULL AND b.sls_order_dt <> 0
       AND length(CAST(b.sls_order_dt AS VARCHAR)) >= 8 AND NOT (length(CAST(b.sls_order_dt AS VARCHAR)) = 8 AND b.sls_order_dt > 0 AND try_strptime(CAST(b.sls_order_dt AS VARCHAR), '%Y%m%d') IS NOT NULL))
   OR (f.field = 'sls_ship_dt' AND b.sls_ship_dt <> 0 AND length(CAST(b.sls_ship_dt AS VARCHAR)) = 8
       AND NOT (length(CAST(b.sls_ship_dt AS VARCHAR)) = 8 AND b.sls_ship_dt > 0 AND try_strptime(CAST(b.sls_ship_dt AS VARCHAR), '%Y%m%d') IS NOT NULL))
   OR (f.field = 'sls_due_dt' AND b.sls_due_dt <> 0 AND length(CAST(b.sls_due_dt AS VARCHAR)) = 8
       AND NOT (length(CAST(b.sls_due_dt AS VARCHAR)) = 8 AND b.sls_due_dt > 0 AND try_strptime(CAST(b.sls_due_dt AS VARCHAR), '%Y%m%d') IS NOT NULL))
