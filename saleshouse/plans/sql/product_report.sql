-- product_report
SELECT
  product_key, product_name, category, subcategory, cost, last_sale_date,
  CAST(date_diff('month', last_sale_date, (SELECT as_of FROM params)) AS INTEGER) AS recency_in_months,
  CASE WHEN total_sales > 40000 THEN 'High Performer'
       WHEN total_sales BETWEEN 10000 AND 40000 THEN 'Avg Performer' ELSE 'Low performer' END AS product_segment,
  total_orders, CAST(total_sales AS BIGINT) AS total_sales, CAST(total_quantitiy AS BIGINT) AS total_quantitiy,
  CAST(lifespan AS INTEGER) AS lifespan, avg_selling_price,
  CAST(CASE WHEN total_orders = 0 THEN 0 ELSE total_sales // NULLIF(total_orders, 0) END AS BIGINT) AS average_selling_value,
  CAST(CASE WHEN lifespan = 0 THEN total_sales ELSE total_sales // NULLIF(lifespan, 0) END AS BIGINT)
    AS average_monthly_revenue
FROM product_metrics
