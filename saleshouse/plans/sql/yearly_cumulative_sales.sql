-- yearly_cumulative_sales
WITH yearly AS (
  SELECT CAST(date_trunc('year', sales_order_date) AS DATE) AS order_year, sum(total_sales) AS total_sales,
         sum(price) // NULLIF(count(price), 0) AS avg_price
  FROM fact_sales WHERE sales_order_date IS NOT NULL GROUP BY 1
)
SELECT order_year, CAST(total_sales AS BIGINT) AS total_sales,
       CAST(sum(total_sales) OVER (ORDER BY order_year) AS BIGINT) AS cumulative_sales,
       CAST(sum(avg_price) OVER (ORDER BY order_year) // NULLIF(count(avg_price) OVER (ORDER BY order_year), 0) AS BIGINT)
         AS moving_average_price
FROM yearly
