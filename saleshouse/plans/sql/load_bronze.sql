-- source: feeds
-- Well-formed and malformed data lines per bronze table of the feed delivery.
SELECT t.table_name, coalesce(c.rows_loaded, 0) AS rows_loaded, coalesce(c.rows_rejected, 0) AS rows_rejected,
       'ok' AS status
FROM (VALUES ('crm_cust_info'), ('crm_prd_info'), ('crm_sales_details'), ('erp_cust_az12'), ('erp_loc_a101'), ('erp_px_cat_g1v2')) t(table_name)
LEFT JOIN (
  SELECT table_name, count(*) FILTER (WHERE reason IS NULL) AS rows_loaded,
         count(*) FILTER (WHERE reason IS NOT NULL) AS rows_rejected
  FROM classified_lines GROUP BY table_name
) c ON t.table_name = c.table_name
