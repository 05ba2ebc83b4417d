-- fact_reconciliation
WITH product_rows AS (
  SELECT upper(rtrim(product_number, ' ')) AS k, count(*) AS n FROM dim_product_info GROUP BY 1
), customer_rows AS (
  SELECT customer_id, count(*) AS n FROM dim_customer_info GROUP BY 1
), silver_side AS (
  SELECT count(*) AS silver_lines,
         count(*) FILTER (WHERE coalesce(p.n, 0) > 1 OR coalesce(c.n, 0) > 1) AS multiplied_lines,
         sum(s.sls_sales) AS silver_sales
  FROM silver_sales s
  LEFT JOIN product_rows p ON upper(rtrim(s.sls_prd_key, ' ')) = p.k
  LEFT JOIN customer_rows c ON s.sls_cust_id = c.customer_id
), fact_side AS (
  SELECT count(*) AS fact_lines, sum(total_sales) AS fact_sales_total FROM fact_sales
)
SELECT s.silver_lines, f.fact_lines, s.multiplied_lines, CAST(s.silver_sales AS BIGINT) AS silver_sales,
       CAST(f.fact_sales_total AS BIGINT) AS fact_sales_total
FROM silver_side s CROSS JOIN fact_side f
