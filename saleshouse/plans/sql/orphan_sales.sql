-- orphan_sales
SELECT CASE WHEN product_key IS NULL AND customer_key IS NULL THEN 'neither'
            WHEN product_key IS NULL THEN 'no_product' ELSE 'no_customer' END AS reason,
       CAST(year(sales_order_date) AS INTEGER) AS order_year, count(*) AS line_count,
       CAST(sum(total_sales) AS BIGINT) AS total_sales
FROM fact_sales WHERE product_key IS NULL OR customer_key IS NULL
GROUP BY 1, 2
