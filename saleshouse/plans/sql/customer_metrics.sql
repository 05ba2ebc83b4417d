-- customer_metrics
SELECT customer_key, customer_number, customer_name, CAST(age AS INTEGER) AS age, country, gender,
       marital_status, total_orders, CAST(all_time_sales AS BIGINT) AS all_time_sales,
       CAST(total_quantity AS BIGINT) AS total_quantity, last_order_date, total_products,
       CAST(lifespan AS INTEGER) AS lifespan
FROM customer_metrics
