-- product_segment_counts
SELECT
  CASE WHEN total_sales > 40000 THEN 'High Performer'
       WHEN total_sales BETWEEN 10000 AND 40000 THEN 'Avg Performer' ELSE 'Low performer' END AS product_segment,
  count(product_key) AS product_count,
  CAST(sum(CASE WHEN product_key IS NOT NULL THEN total_sales END) AS BIGINT) AS total_sales
FROM product_metrics GROUP BY 1
