-- first_order_cohorts
WITH lines AS (
  SELECT * FROM fact_sales WHERE customer_key IS NOT NULL AND sales_order_date IS NOT NULL
), cohorts AS (
  SELECT customer_key, CAST(date_trunc('month', min(sales_order_date)) AS DATE) AS cohort_month FROM lines GROUP BY 1
)
SELECT c.cohort_month, count(DISTINCT l.customer_key) AS customers, count(DISTINCT l.sales_order_number) AS orders,
       CAST(sum(l.total_sales) AS BIGINT) AS total_sales,
       CAST(sum(CASE WHEN l.sales_order_date < c.cohort_month + INTERVAL 12 MONTH THEN l.total_sales END) AS BIGINT)
         AS first_year_sales
FROM lines l JOIN cohorts c ON l.customer_key = c.customer_key
GROUP BY 1
