-- Monthly totals of the cleaned order lines with a cleaned order date.
SELECT CAST(date_trunc('month', sls_order_dt) AS DATE) AS order_month, count(*) AS lines,
       CAST(sum(sls_sales) AS BIGINT) AS total_sales, CAST(sum(sls_quantity) AS BIGINT) AS quantity
FROM silver_sales
WHERE sls_order_dt IS NOT NULL
GROUP BY 1
