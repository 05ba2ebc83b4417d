-- monthly_order_value
SELECT CAST(date_trunc('month', sales_order_date) AS DATE) AS order_month,
       count(DISTINCT sales_order_number) AS orders, CAST(sum(total_sales) AS BIGINT) AS total_sales,
       CAST(CASE WHEN sum(total_sales) = 0 THEN 0
                 ELSE sum(total_sales) // NULLIF(count(DISTINCT sales_order_number), 0) END AS BIGINT) AS avg_order_value
FROM fact_sales WHERE sales_order_date IS NOT NULL GROUP BY 1
