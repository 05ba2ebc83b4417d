-- monthly_cumulative_sales
WITH monthly AS (
  SELECT CAST(date_trunc('month', sales_order_date) AS DATE) AS order_date, sum(total_sales) AS total_sales
  FROM fact_sales WHERE sales_order_date IS NOT NULL GROUP BY 1
)
SELECT order_date, CAST(total_sales AS BIGINT) AS total_sales,
       CAST(sum(total_sales) OVER (PARTITION BY order_date ORDER BY order_date) AS BIGINT) AS cumulative_monthly_sales
FROM monthly
