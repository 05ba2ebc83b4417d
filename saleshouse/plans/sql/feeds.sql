-- The feed delivery (file, line_no, line) parsed into typed bronze rows.
-- A file's feed is its base name without a three-digit part suffix and extension; line 1 is
-- the header; empty lines are skipped; one final carriage return is dropped; fields split at
-- every comma and an empty field is NULL.  feed_<table> holds the well-formed rows.
routed_lines AS (
  SELECT file, line_no, line, regexp_replace(line, '\r$', '') AS text,
    CASE regexp_extract(lower(file), '^(?:.*/)?([^/]*?)(?:_[0-9]{3})?(?:\.[^./]*)?$', 1)
      WHEN 'cust_info' THEN 'crm_cust_info'
      WHEN 'prd_info' THEN 'crm_prd_info'
      WHEN 'sales_details' THEN 'crm_sales_details'
      WHEN 'cust_az12' THEN 'erp_cust_az12'
      WHEN 'loc_a101' THEN 'erp_loc_a101'
      WHEN 'px_cat_g1v2' THEN 'erp_px_cat_g1v2'
    END AS table_name
  FROM feed_lines
),
data_lines AS (
  SELECT file, line_no, line, table_name, string_split(text, ',') AS f
  FROM routed_lines
  WHERE table_name IS NOT NULL AND line_no <> 1 AND text <> ''
),
classified_lines AS (
  SELECT *, CASE table_name
    WHEN 'crm_cust_info' THEN CASE WHEN len(f) <> 7 THEN 'field_count' ELSE coalesce(CASE WHEN NOT (NULLIF(f[1], '') IS NULL OR (regexp_full_match(NULLIF(f[1], ''), ' *-?[0-9]+ *') AND TRY_CAST(trim(NULLIF(f[1], ''), ' ') AS BIGINT) IS NOT NULL)) THEN 'bad_integer' END, CASE WHEN NOT (NULLIF(f[7], '') IS NULL OR (regexp_full_match(NULLIF(f[7], ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(NULLIF(f[7], ''), '%Y-%m-%d') IS NOT NULL)) THEN 'bad_date' END) END
    WHEN 'crm_prd_info' THEN CASE WHEN len(f) <> 7 THEN 'field_count' ELSE coalesce(CASE WHEN NOT (NULLIF(f[1], '') IS NULL OR (regexp_full_match(NULLIF(f[1], ''), ' *-?[0-9]+ *') AND TRY_CAST(trim(NULLIF(f[1], ''), ' ') AS BIGINT) IS NOT NULL)) THEN 'bad_integer' END, CASE WHEN NOT (NULLIF(f[4], '') IS NULL OR (regexp_full_match(NULLIF(f[4], ''), ' *-?[0-9]+ *') AND TRY_CAST(trim(NULLIF(f[4], ''), ' ') AS INTEGER) IS NOT NULL)) THEN 'bad_integer' END, CASE WHEN NOT (NULLIF(f[6], '') IS NULL OR (regexp_full_match(NULLIF(f[6], ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') AND try_strptime(CASE WHEN length(NULLIF(f[6], '')) = 10 THEN NULLIF(f[6], '') || ' 00:00:00' ELSE NULLIF(f[6], '') END, '%Y-%m-%d %H:%M:%S') IS NOT NULL)) THEN 'bad_date' END, CASE WHEN NOT (NULLIF(f[7], '') IS NULL OR (regexp_full_match(NULLIF(f[7], ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') AND try_strptime(CASE WHEN length(NULLIF(f[7], '')) = 10 THEN NULLIF(f[7], '') || ' 00:00:00' ELSE NULLIF(f[7], '') END, '%Y-%m-%d %H:%M:%S') IS NOT NULL)) THEN 'bad_date' END) END
    WHEN 'crm_sales_details' THEN CASE WHEN len(f) <> 9 THEN 'field_count' ELSE coalesce(CASE WHEN NOT (NULLIF(f[3], '') IS NULL OR (regexp_full_match(NULLIF(f[3], ''), ' *-?[0-9]+ *') AND TRY_CAST(trim(NULLIF(f[3], ''), ' ') AS BIGINT) IS NOT NULL)) THEN 'bad_integer' END, CASE WHEN NOT (NULLIF(f[4], '') IS NULL OR (regexp_full_match(NULLIF(f[4], ''), ' *-?[0-9]+ *') AND TRY_CAST(trim(NULLIF(f[4], ''), ' ') AS INTEGER) IS NOT NULL)) THEN 'bad_integer' END, CASE WHEN NOT (NULLIF(f[5], '') IS NULL OR (regexp_full_match(NULLIF(f[5], ''), ' *-?[0-9]+ *') AND TRY_CAST(trim(NULLIF(f[5], ''), ' ') AS INTEGER) IS NOT NULL)) THEN 'bad_integer' END, CASE WHEN NOT (NULLIF(f[6], '') IS NULL OR (regexp_full_match(NULLIF(f[6], ''), ' *-?[0-9]+ *') AND TRY_CAST(trim(NULLIF(f[6], ''), ' ') AS INTEGER) IS NOT NULL)) THEN 'bad_integer' END, CASE WHEN NOT (NULLIF(f[7], '') IS NULL OR (regexp_full_match(NULLIF(f[7], ''), ' *-?[0-9]+ *') AND TRY_CAST(trim(NULLIF(f[7], ''), ' ') AS INTEGER) IS NOT NULL)) THEN 'bad_integer' END, CASE WHEN NOT (NULLIF(f[8], '') IS NULL OR (regexp_full_match(NULLIF(f[8], ''), ' *-?[0-9]+ *') AND TRY_CAST(trim(NULLIF(f[8], ''), ' ') AS INTEGER) IS NOT NULL)) THEN 'bad_integer' END, CASE WHEN NOT (NULLIF(f[9], '') IS NULL OR (regexp_full_match(NULLIF(f[9], ''), ' *-?[0-9]+ *') AND TRY_CAST(trim(NULLIF(f[9], ''), ' ') AS INTEGER) IS NOT NULL)) THEN 'bad_integer' END) END
    WHEN 'erp_cust_az12' THEN CASE WHEN len(f) <> 3 THEN 'field_count' ELSE coalesce(CASE WHEN NOT (NULLIF(f[2], '') IS NULL OR (regexp_full_match(NULLIF(f[2], ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(NULLIF(f[2], ''), '%Y-%m-%d') IS NOT NULL)) THEN 'bad_date' END) END
    WHEN 'erp_loc_a101' THEN CASE WHEN len(f) <> 2 THEN 'field_count' ELSE NULL END
    WHEN 'erp_px_cat_g1v2' THEN CASE WHEN len(f) <> 4 THEN 'field_count' ELSE NULL END
  END AS reason
  FROM data_lines
),
feed_crm_cust_info AS (
  SELECT file, line_no, TRY_CAST(trim(NULLIF(f[1], ''), ' ') AS BIGINT) AS cst_id, NULLIF(f[2], '') AS cst_key, NULLIF(f[3], '') AS cst_firstname, NULLIF(f[4], '') AS cst_lastname, NULLIF(f[5], '') AS cst_marital_status, NULLIF(f[6], '') AS cst_gndr, CAST(try_strptime(NULLIF(f[7], ''), '%Y-%m-%d') AS DATE) AS cst_create_date
  FROM classified_lines WHERE table_name = 'crm_cust_info' AND reason IS NULL
),
feed_crm_prd_info AS (
  SELECT file, line_no, TRY_CAST(trim(NULLIF(f[1], ''), ' ') AS BIGINT) AS prd_id, NULLIF(f[2], '') AS prd_key, NULLIF(f[3], '') AS prd_nm, TRY_CAST(trim(NULLIF(f[4], ''), ' ') AS INTEGER) AS prd_cost, NULLIF(f[5], '') AS prd_line, CAST(try_strptime(CASE WHEN length(NULLIF(f[6], '')) = 10 THEN NULLIF(f[6], '') || ' 00:00:00' ELSE NULLIF(f[6], '') END, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS prd_start_dt, CAST(try_strptime(CASE WHEN length(NULLIF(f[7], '')) = 10 THEN NULLIF(f[7], '') || ' 00:00:00' ELSE NULLIF(f[7], '') END, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS prd_end_dt
  FROM classified_lines WHERE table_name = 'crm_prd_info' AND reason IS NULL
),
feed_crm_sales_details AS (
  SELECT file, line_no, NULLIF(f[1], '') AS sls_ord_num, NULLIF(f[2], '') AS sls_prd_key, TRY_CAST(trim(NULLIF(f[3], ''), ' ') AS BIGINT) AS sls_cust_id, TRY_CAST(trim(NULLIF(f[4], ''), ' ') AS INTEGER) AS sls_order_dt, TRY_CAST(trim(NULLIF(f[5], ''), ' ') AS INTEGER) AS sls_ship_dt, TRY_CAST(trim(NULLIF(f[6], ''), ' ') AS INTEGER) AS sls_due_dt, TRY_CAST(trim(NULLIF(f[7], ''), ' ') AS INTEGER) AS sls_sales, TRY_CAST(trim(NULLIF(f[8], ''), ' ') AS INTEGER) AS sls_quantity, TRY_CAST(trim(NULLIF(f[9], ''), ' ') AS INTEGER) AS sls_price
  FROM classified_lines WHERE table_name = 'crm_sales_details' AND reason IS NULL
),
feed_erp_cust_az12 AS (
  SELECT file, line_no, NULLIF(f[1], '') AS cid, CAST(try_strptime(NULLIF(f[2], ''), '%Y-%m-%d') AS DATE) AS bdate, NULLIF(f[3], '') AS gen
  FROM classified_lines WHERE table_name = 'erp_cust_az12' AND reason IS NULL
),
feed_erp_loc_a101 AS (
  SELECT file, line_no, NULLIF(f[1], '') AS cid, NULLIF(f[2], '') AS cntry
  FROM classified_lines WHERE table_name = 'erp_loc_a101' AND reason IS NULL
),
feed_erp_px_cat_g1v2 AS (
  SELECT file, line_no, NULLIF(f[1], '') AS id, NULLIF(f[2], '') AS cat, NULLIF(f[3], '') AS subcat, NULLIF(f[4], '') AS maintenance
  FROM classified_lines WHERE table_name = 'erp_px_cat_g1v2' AND reason IS NULL
)
