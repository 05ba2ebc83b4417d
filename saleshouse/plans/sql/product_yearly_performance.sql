-- product_yearly_performance
WITH per_year AS (
  SELECT year(f.sales_order_date) AS year, upper(rtrim(d.product_name, ' ')) AS name_k,
         min(d.product_name) AS product_name, sum(f.total_sales) AS current_sales
  FROM fact_sales f JOIN dim_product_info d ON f.product_key = d.product_key
  WHERE f.sales_order_date IS NOT NULL
  GROUP BY 1, 2
), compared AS (
  SELECT year, min(product_name) OVER (PARTITION BY name_k) AS product_name, current_sales,
         sum(current_sales) OVER (PARTITION BY name_k) // NULLIF(count(current_sales) OVER (PARTITION BY name_k), 0)
           AS avg_sales,
         lag(current_sales) OVER (PARTITION BY name_k ORDER BY year) AS previous_year_sales
  FROM per_year
)
SELECT CAST(year AS INTEGER) AS year, product_name, CAST(current_sales AS BIGINT) AS current_sales,
       CAST(avg_sales AS BIGINT) AS avg_sales, CAST(current_sales - avg_sales AS BIGINT) AS sales_diff,
       CASE WHEN current_sales - avg_sales > 0 THEN 'Higher' WHEN current_sales - avg_sales < 0 THEN 'Lower' ELSE 'Same' END AS sales_flag,
       CAST(previous_year_sales AS BIGINT) AS previous_year_sales,
       CAST(current_sales - previous_year_sales AS BIGINT) AS diff_py,
       CASE WHEN current_sales - previous_year_sales > 0 THEN 'Increase' WHEN current_sales - previous_year_sales < 0 THEN 'Decrease' ELSE 'Same' END AS year_to_year_flag
FROM compared
ORDER BY product_name NULLS FIRST, year
