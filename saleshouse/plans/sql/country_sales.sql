-- country_sales
SELECT min(d.country) AS country, count(DISTINCT f.customer_key) AS customers,
       count(DISTINCT f.sales_order_number) AS orders, CAST(sum(f.total_sales) AS BIGINT) AS total_sales
FROM fact_sales f LEFT JOIN dim_customer_info d ON f.customer_key = d.customer_key
WHERE f.sales_order_date IS NOT NULL
GROUP BY upper(rtrim(d.country, ' '))
