-- late_shipments
SELECT CAST(date_trunc('month', sls_order_dt) AS DATE) AS order_month, count(*) AS lines,
       count(*) FILTER (WHERE sls_ship_dt > sls_due_dt) AS shipped_late,
       count(*) FILTER (WHERE sls_ship_dt < sls_order_dt) AS shipped_before_order,
       count(*) FILTER (WHERE sls_ship_dt IS NULL) AS missing_ship_date,
       avg(CAST(date_diff('day', sls_order_dt, sls_ship_dt) AS DOUBLE)) AS avg_days_to_ship
FROM silver_sales WHERE sls_order_dt IS NOT NULL GROUP BY 1
