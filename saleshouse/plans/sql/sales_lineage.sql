-- source: feeds
-- Each order line with the feed lines behind its row of the sales fact.
WITH products AS (
  SELECT file, line_no, upper(rtrim(substring(prd_key, 7), ' ')) AS product,
         upper(rtrim(replace(substring(prd_key, 1, 5), '-', '_'), ' ')) AS category
  FROM (
    SELECT *, lead(prd_start_dt) OVER (
      PARTITION BY upper(rtrim(prd_key, ' '))
      ORDER BY prd_start_dt NULLS FIRST, prd_id NULLS FIRST, prd_key NULLS FIRST, prd_nm NULLS FIRST,
               prd_cost NULLS FIRST, prd_line NULLS FIRST, prd_end_dt NULLS FIRST) AS next_start
    FROM feed_crm_prd_info
  ) chained
  QUALIFY row_number() OVER (PARTITION BY prd_id, prd_key, prd_nm, prd_cost, prd_line, prd_start_dt, prd_end_dt ORDER BY file, line_no)
    <= count(*) FILTER (WHERE next_start IS NULL) OVER (PARTITION BY prd_id, prd_key, prd_nm, prd_cost, prd_line, prd_start_dt, prd_end_dt)
), customers AS (
  SELECT file, line_no, cst_id, upper(rtrim(cst_key, ' ')) AS number
  FROM feed_crm_cust_info
  WHERE cst_id IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY cst_id
    ORDER BY cst_create_date DESC NULLS LAST, cst_key NULLS FIRST, cst_firstname NULLS FIRST, cst_lastname NULLS FIRST,
             cst_marital_status NULLS FIRST, cst_gndr NULLS FIRST, file, line_no) = 1
), links AS (
  SELECT file, line_no, sls_ord_num, 'sales' AS role, file AS source_file, line_no AS source_line_no FROM feed_crm_sales_details
  UNION ALL
  SELECT s.file, s.line_no, s.sls_ord_num, 'product', p.file, p.line_no
  FROM feed_crm_sales_details s JOIN products p ON upper(rtrim(s.sls_prd_key, ' ')) = p.product
  UNION ALL
  SELECT DISTINCT s.file, s.line_no, s.sls_ord_num, 'category', c.file, c.line_no
  FROM feed_crm_sales_details s JOIN products p ON upper(rtrim(s.sls_prd_key, ' ')) = p.product
  JOIN feed_erp_px_cat_g1v2 c ON upper(rtrim(c.id, ' ')) = p.category
  UNION ALL
  SELECT s.file, s.line_no, s.sls_ord_num, 'customer', c.file, c.line_no
  FROM feed_crm_sales_details s JOIN customers c ON s.sls_cust_id = c.cst_id
  UNION ALL
  SELECT s.file, s.line_no, s.sls_ord_num, 'demographics', d.file, d.line_no
  FROM feed_crm_sales_details s JOIN customers c ON s.sls_cust_id = c.cst_id
  JOIN feed_erp_cust_az12 d ON upper(rtrim(CASE WHEN upper(substring(d.cid, 1, 3)) = 'NAS' THEN substring(d.cid, 4) ELSE d.cid END, ' ')) = c.number
  UNION ALL
  SELECT s.file, s.line_no, s.sls_ord_num, 'location', l.file, l.line_no
  FROM feed_crm_sales_details s JOIN customers c ON s.sls_cust_id = c.cst_id
  JOIN feed_erp_loc_a101 l ON upper(rtrim(replace(l.cid, '-', ''), ' ')) = c.number
)
SELECT k.file, k.line_no, k.sls_ord_num AS sales_order_number, k.role, k.source_file, k.source_line_no, f.line AS source_line
FROM links k JOIN feed_lines f ON f.file = k.source_file AND f.line_no = k.source_line_no
