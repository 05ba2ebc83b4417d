-- subcategory_share_within_category
WITH per_sub AS (
  SELECT upper(rtrim(d.category, ' ')) AS cat_k, upper(rtrim(d.subcategory, ' ')) AS sub_k,
         min(d.category) AS category, min(d.subcategory) AS subcategory, sum(f.total_sales) AS total_sales
  FROM fact_sales f LEFT JOIN dim_product_info d ON f.product_key = d.product_key
  GROUP BY 1, 2
), ratio AS (
  SELECT min(category) OVER (PARTITION BY cat_k) AS category, subcategory, total_sales,
         CAST(total_sales AS DOUBLE) * 100.0 / NULLIF(CAST(sum(total_sales) OVER (PARTITION BY cat_k) AS DOUBLE), 0.0) AS x
  FROM per_sub
)
SELECT category, subcategory, CAST(total_sales AS BIGINT) AS total_sales, sign(x) * floor(abs(x) * 100.0 + 0.5) / 100.0 AS share_pct FROM ratio
