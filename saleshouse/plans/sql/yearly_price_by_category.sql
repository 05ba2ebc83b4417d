-- yearly_price_by_category
WITH per_year AS (
  SELECT upper(rtrim(d.category, ' ')) AS cat_k, year(f.sales_order_date) AS year, min(d.category) AS category,
         sum(f.price) // NULLIF(count(f.price), 0) AS avg_price
  FROM fact_sales f LEFT JOIN dim_product_info d ON f.product_key = d.product_key
  WHERE f.sales_order_date IS NOT NULL
  GROUP BY 1, 2
)
SELECT min(category) OVER (PARTITION BY cat_k) AS category, CAST(year AS INTEGER) AS year,
       CAST(avg_price AS BIGINT) AS avg_price,
       CAST(sum(avg_price) OVER running // NULLIF(count(avg_price) OVER running, 0) AS BIGINT) AS moving_average_price
FROM per_year
WINDOW running AS (PARTITION BY cat_k ORDER BY year)
