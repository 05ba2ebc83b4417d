-- customer_yearly_spend
WITH per_year AS (
  SELECT customer_key, year(sales_order_date) AS year, count(DISTINCT sales_order_number) AS orders,
         sum(total_sales) AS total_sales
  FROM fact_sales WHERE customer_key IS NOT NULL AND sales_order_date IS NOT NULL GROUP BY 1, 2
), compared AS (
  SELECT *, lag(total_sales) OVER (PARTITION BY customer_key ORDER BY year) AS prev FROM per_year
)
SELECT customer_key, CAST(year AS INTEGER) AS year, orders, CAST(total_sales AS BIGINT) AS total_sales,
       CAST(prev AS BIGINT) AS previous_year_sales, CASE WHEN total_sales - prev > 0 THEN 'Increase' WHEN total_sales - prev < 0 THEN 'Decrease' ELSE 'Same' END AS change_flag
FROM compared
