-- product_line_sales
WITH current_line AS (
  SELECT prd_id, min(prd_line) AS product_line FROM silver_products WHERE prd_end_dt IS NULL GROUP BY prd_id
), lines AS (
  SELECT f.product_key, f.total_sales, c.product_line
  FROM fact_sales f
  LEFT JOIN dim_product_info d ON f.product_key = d.product_key
  LEFT JOIN current_line c ON d.product_id = c.prd_id
  WHERE f.sales_order_date IS NOT NULL
)
SELECT product_line, count(DISTINCT product_key) AS products, count(*) AS lines,
       CAST(sum(total_sales) AS BIGINT) AS total_sales
FROM lines GROUP BY product_line
