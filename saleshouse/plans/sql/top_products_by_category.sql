-- top_products_by_category
WITH per_product AS (
  SELECT product_key, sum(total_sales) AS total_sales
  FROM fact_sales WHERE sales_order_date IS NOT NULL AND product_key IS NOT NULL GROUP BY 1
), ranked AS (
  SELECT d.category, p.product_key, d.product_name, p.total_sales,
         row_number() OVER (PARTITION BY upper(rtrim(d.category, ' '))
                            ORDER BY p.total_sales DESC NULLS LAST, p.product_key) AS sales_rank
  FROM per_product p LEFT JOIN dim_product_info d ON p.product_key = d.product_key
)
SELECT category, product_key, product_name, CAST(total_sales AS BIGINT) AS total_sales,
       CAST(sales_rank AS INTEGER) AS sales_rank
FROM ranked WHERE sales_rank <= 5
