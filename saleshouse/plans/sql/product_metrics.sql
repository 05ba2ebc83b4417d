-- product_metrics
SELECT product_key, product_name, category, subcategory, cost, total_orders,
       CAST(total_sales AS BIGINT) AS total_sales, CAST(total_quantitiy AS BIGINT) AS total_quantitiy, total_customers,
       CAST(lifespan AS INTEGER) AS lifespan, last_sale_date, avg_selling_price
FROM product_metrics
