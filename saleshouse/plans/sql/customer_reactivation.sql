-- Customers with two or more dated order days: usual gap between consecutive order days and
-- days since the last order.
WITH order_days AS (
  SELECT DISTINCT customer_key, sales_order_date AS d
  FROM fact_sales WHERE customer_key IS NOT NULL AND sales_order_date IS NOT NULL
), gaps AS (
  SELECT customer_key, d, date_diff('day', lag(d) OVER (PARTITION BY customer_key ORDER BY d), d) AS gap
  FROM order_days
), per_customer AS (
  SELECT customer_key, count(*) AS order_days, max(d) AS last_order_date, avg(gap) AS usual
  FROM gaps GROUP BY customer_key HAVING count(*) >= 2
), sales AS (
  SELECT customer_key, sum(total_sales) AS total_sales
  FROM fact_sales WHERE customer_key IS NOT NULL AND sales_order_date IS NOT NULL GROUP BY customer_key
)
SELECT p.customer_key, p.order_days, p.last_order_date,
       sign(p.usual) * floor(abs(p.usual) * 100.0 + 0.5) / 100.0 AS usual_gap_days,
       CAST(date_diff('day', p.last_order_date, (SELECT as_of FROM params)) AS INTEGER) AS days_since_last_order,
       sign(r) * floor(abs(r) * 100.0 + 0.5) / 100.0 AS gap_ratio,
       CAST(s.total_sales AS BIGINT) AS total_sales
FROM (
  SELECT *, CAST(date_diff('day', last_order_date, (SELECT as_of FROM params)) AS DOUBLE) / NULLIF(usual, 0.0) AS r
  FROM per_customer
) p
JOIN sales s ON p.customer_key = s.customer_key
