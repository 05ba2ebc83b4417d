-- products_bought_together
WITH baskets AS (
  SELECT sales_order_number AS o, list(DISTINCT product_key) AS products
  FROM fact_sales WHERE sales_order_number IS NOT NULL AND product_key IS NOT NULL GROUP BY ALL
),
single AS (SELECT o, unnest(products) AS k FROM baskets),
reach AS (SELECT k, count(*) AS n FROM single GROUP BY k),
pairs AS (
  SELECT s.k AS a, t.k AS b, count(*) AS n FROM single s JOIN single t ON s.o = t.o AND s.k < t.k GROUP BY ALL
)
SELECT a AS product_key, b AS other_product_key, p.product_name, q.product_name AS other_product_name,
       pairs.n AS orders_together, r.n AS product_orders, u.n AS other_product_orders,
       pairs.n * (SELECT count(*) FROM baskets) / (CAST(r.n AS DOUBLE) * u.n) AS lift
FROM pairs JOIN reach r ON r.k = a JOIN reach u ON u.k = b
JOIN dim_product_info p ON p.product_key = a JOIN dim_product_info q ON q.product_key = b
