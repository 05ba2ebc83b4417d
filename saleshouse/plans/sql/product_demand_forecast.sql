-- product_demand_forecast
WITH sold AS (
  SELECT product_key, year(sales_order_date) * 12 + month(sales_order_date) - 1 AS m, coalesce(sum(quantity), 0) AS q
  FROM fact_sales WHERE product_key IS NOT NULL AND sales_order_date IS NOT NULL GROUP BY ALL
),
span AS (SELECT product_key, min(m) AS first_m, (SELECT max(m) FROM sold) AS last_m FROM sold GROUP BY product_key),
history AS (
  SELECT s.product_key, u.m, CAST(coalesce(q, 0) AS DOUBLE) AS y
  FROM (SELECT product_key, unnest(range(first_m, last_m + 1)) AS m FROM span) u
  JOIN span s USING (product_key) LEFT JOIN sold USING (product_key, m)
),
centred AS (
  SELECT *, avg(m) OVER season AS mean_m, avg(y) OVER season AS mean_y FROM history
  WINDOW season AS (PARTITION BY product_key, m % 12)
),
fit AS (
  SELECT product_key, count(*) AS months, avg(y) AS mean_demand,
         sum((m - mean_m) * (y - mean_y)) / nullif(sum((m - mean_m) * (m - mean_m)), 0) AS slope
  FROM centred GROUP BY product_key
),
coming AS (SELECT product_key, unnest(range(last_m + 1, last_m + 13)) AS m FROM span)
SELECT c.product_key, d.product_name, make_date(c.m // 12, c.m % 12 + 1, 1) AS forecast_month,
       greatest(0, CASE WHEN f.months >= 24 THEN s.mean_y + f.slope * (c.m - s.mean_m) ELSE f.mean_demand END) AS expected_quantity
FROM coming c JOIN fit f USING (product_key)
LEFT JOIN (SELECT DISTINCT product_key, m % 12 AS season, mean_m, mean_y FROM centred) s
  ON s.product_key = c.product_key AND s.season = c.m % 12
LEFT JOIN dim_product_info d ON d.product_key = c.product_key
