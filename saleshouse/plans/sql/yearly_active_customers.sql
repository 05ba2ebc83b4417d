-- yearly_active_customers
WITH lines AS (
  SELECT * FROM fact_sales WHERE customer_key IS NOT NULL AND sales_order_date IS NOT NULL
), first_year AS (
  SELECT customer_key, year(min(sales_order_date)) AS first_year FROM lines GROUP BY 1
), per_year AS (
  SELECT year(l.sales_order_date) AS year, count(DISTINCT l.customer_key) AS active_customers,
         count(DISTINCT CASE WHEN year(l.sales_order_date) = fy.first_year THEN l.customer_key END) AS new_customers,
         count(DISTINCT l.sales_order_number) AS orders, sum(l.total_sales) AS total_sales
  FROM lines l JOIN first_year fy ON l.customer_key = fy.customer_key
  GROUP BY 1
)
SELECT CAST(year AS INTEGER) AS year, active_customers, new_customers, active_customers - new_customers AS returning_customers,
       orders, CAST(total_sales AS BIGINT) AS total_sales
FROM per_year
