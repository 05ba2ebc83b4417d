-- sales_data_mart
SELECT f.*, c.* EXCLUDE (customer_key), p.* EXCLUDE (product_key)
FROM fact_sales f
LEFT JOIN dim_customer_info c ON c.customer_key = f.customer_key
LEFT JOIN dim_product_info p ON p.product_key = f.product_key
