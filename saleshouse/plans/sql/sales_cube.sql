-- sales_cube
WITH lines AS (
  SELECT f.sales_order_number, f.customer_key, f.quantity, f.total_sales,
         CAST(date_trunc('month', f.sales_order_date) AS DATE) AS order_month,
         min(c.country) OVER (PARTITION BY upper(rtrim(c.country, ' '))) AS country,
         min(c.gender) OVER (PARTITION BY upper(rtrim(c.gender, ' '))) AS gender,
         min(p.category) OVER (PARTITION BY upper(rtrim(p.category, ' '))) AS category
  FROM fact_sales f
  LEFT JOIN dim_customer_info c ON f.customer_key = c.customer_key
  LEFT JOIN dim_product_info p ON f.product_key = p.product_key
  WHERE f.sales_order_date IS NOT NULL
)
SELECT concat_ws(',', CASE WHEN grouping(order_month) = 0 THEN 'order_month' END, CASE WHEN grouping(country) = 0 THEN 'country' END,
                 CASE WHEN grouping(gender) = 0 THEN 'gender' END, CASE WHEN grouping(category) = 0 THEN 'category' END) AS grouped_by,
       order_month, country, gender, category,
       count(DISTINCT sales_order_number) AS orders, count(DISTINCT customer_key) AS customers,
       CAST(sum(quantity) AS BIGINT) AS quantity, CAST(sum(total_sales) AS BIGINT) AS total_sales
FROM lines
GROUP BY CUBE (order_month, country, gender, category)
HAVING count(*) > 0
