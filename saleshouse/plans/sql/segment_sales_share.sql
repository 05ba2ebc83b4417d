-- segment_sales_share
WITH per_segment AS (
  SELECT customer_segment, count(customer_key) AS customers, sum(spending) AS total_sales
  FROM customer_spending GROUP BY 1
), ratio AS (
  SELECT *, CAST(total_sales AS DOUBLE) * 100.0 / NULLIF(CAST(sum(total_sales) OVER () AS DOUBLE), 0.0) AS x
  FROM per_segment
)
SELECT customer_segment, customers, CAST(total_sales AS BIGINT) AS total_sales, sign(x) * floor(abs(x) * 100.0 + 0.5) / 100.0 AS share_pct
FROM ratio
