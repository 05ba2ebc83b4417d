-- category_yearly_sales
WITH per_year AS (
  SELECT upper(rtrim(d.category, ' ')) AS cat_k, year(f.sales_order_date) AS year, min(d.category) AS category,
         sum(f.total_sales) AS total_sales
  FROM fact_sales f LEFT JOIN dim_product_info d ON f.product_key = d.product_key
  WHERE f.sales_order_date IS NOT NULL
  GROUP BY 1, 2
), compared AS (
  SELECT min(category) OVER (PARTITION BY cat_k) AS category, year, total_sales,
         lag(total_sales) OVER (PARTITION BY cat_k ORDER BY year) AS prev
  FROM per_year
)
SELECT category, CAST(year AS INTEGER) AS year, CAST(total_sales AS BIGINT) AS total_sales,
       CAST(prev AS BIGINT) AS previous_year_sales, CAST(total_sales - prev AS BIGINT) AS diff_py,
       CASE WHEN total_sales - prev > 0 THEN 'Increase' WHEN total_sales - prev < 0 THEN 'Decrease' ELSE 'Same' END AS year_to_year_flag
FROM compared
