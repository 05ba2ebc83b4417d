-- category_share
WITH per_category AS (
  SELECT upper(rtrim(d.category, ' ')) AS cat_k, min(d.category) AS category, sum(f.total_sales) AS total_sales
  FROM fact_sales f LEFT JOIN dim_product_info d ON f.product_key = d.product_key
  GROUP BY 1
), ratio AS (
  SELECT category, total_sales,
         CAST(total_sales AS DOUBLE) * 100.0 / NULLIF(CAST(sum(total_sales) OVER () AS DOUBLE), 0.0) AS x
  FROM per_category
), rounded AS (
  SELECT category, total_sales, sign(x) * floor(abs(x) * 100.0 + 0.5) / 100.0 AS pct FROM ratio
)
SELECT category, CAST(total_sales AS BIGINT) AS total_sales,
       CASE WHEN pct IS NULL THEN NULL
            WHEN pct = trunc(pct) THEN CAST(CAST(pct AS BIGINT) AS VARCHAR) || ' %'
            ELSE CAST(pct AS VARCHAR) || ' %' END AS part_to_whole
FROM rounded
