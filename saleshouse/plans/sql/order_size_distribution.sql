-- Orders per month of their first dated line and number of lines, with sales and mean order value.
WITH per_order AS (
  SELECT sales_order_number, min(sales_order_date) AS first_date, count(*) AS lines, sum(total_sales) AS sales
  FROM fact_sales
  WHERE sales_order_date IS NOT NULL AND sales_order_number IS NOT NULL
  GROUP BY sales_order_number
)
SELECT CAST(date_trunc('month', first_date) AS DATE) AS order_month,
       CASE WHEN lines = 1 THEN '1 line' WHEN lines = 2 THEN '2 lines' WHEN lines = 3 THEN '3 lines'
            ELSE '4+ lines' END AS order_size,
       count(*) AS orders, CAST(sum(sales) AS BIGINT) AS total_sales,
       CAST(sum(sales) // count(*) AS BIGINT) AS avg_order_value
FROM per_order
GROUP BY 1, 2
