-- cost_range_distribution
SELECT count(product_key) AS total_products, cost_range
FROM (
  SELECT product_key,
         CASE WHEN cost < 100 THEN 'Below 100' WHEN cost BETWEEN 100 AND 500 THEN '100-500'
              WHEN cost BETWEEN 500 AND 1000 THEN '500 -1000' WHEN cost BETWEEN 1000 AND 1500 THEN '1000 - 1500'
              ELSE 'Above 1500' END AS cost_range
  FROM dim_product_info
) banded
GROUP BY cost_range
ORDER BY total_products, cost_range
