-- Realised unit price and margin per product and month from priced, dated order lines.
WITH per_month AS (
  SELECT product_key, CAST(date_trunc('month', sales_order_date) AS DATE) AS order_month, count(*) AS lines,
         sum(CASE WHEN total_sales IS NOT NULL AND quantity IS NOT NULL THEN quantity END) AS quantity,
         sum(CASE WHEN total_sales IS NOT NULL AND quantity IS NOT NULL THEN total_sales END) AS total_sales
  FROM fact_sales
  WHERE sales_order_date IS NOT NULL AND product_key IS NOT NULL
  GROUP BY 1, 2
), priced AS (
  SELECT m.*, d.cost,
         CAST(m.total_sales AS DOUBLE) / NULLIF(CAST(m.quantity AS DOUBLE), 0.0) AS p,
         CAST(m.total_sales - d.cost * m.quantity AS DOUBLE) * 100.0 / NULLIF(CAST(m.total_sales AS DOUBLE), 0.0) AS g
  FROM per_month m LEFT JOIN dim_product_info d ON m.product_key = d.product_key
)
SELECT product_key, order_month, lines, CAST(quantity AS BIGINT) AS quantity, CAST(total_sales AS BIGINT) AS total_sales,
       sign(p) * floor(abs(p) * 100.0 + 0.5) / 100.0 AS unit_price, cost,
       sign(g) * floor(abs(g) * 100.0 + 0.5) / 100.0 AS margin_pct
FROM priced
