-- sales_quality_summary
WITH counts AS (
  SELECT
    count(*) FILTER (WHERE raw_order_dt IS NOT NULL AND sls_order_dt IS NULL) AS order_date_nulled,
    count(*) FILTER (WHERE raw_ship_dt IS NOT NULL AND sls_ship_dt IS NULL) AS ship_date_nulled,
    count(*) FILTER (WHERE raw_due_dt IS NOT NULL AND sls_due_dt IS NULL) AS due_date_nulled,
    count(*) FILTER (WHERE raw_sales IS DISTINCT FROM sls_sales) AS sales_changed,
    count(*) FILTER (WHERE raw_price IS DISTINCT FROM sls_price) AS price_changed,
    count(*) FILTER (WHERE sls_sales IS NULL) AS sales_null,
    count(*) FILTER (WHERE sls_price IS NULL) AS price_null,
    count(*) FILTER (WHERE sls_ship_dt < sls_order_dt) AS ship_before_order,
    count(*) FILTER (WHERE sls_cust_id IS NULL OR sls_cust_id <= 0) AS customer_id_missing
  FROM sales_raw_clean
)
SELECT rule, CAST(line_count AS BIGINT) AS line_count
FROM counts
UNPIVOT (line_count FOR rule IN (order_date_nulled, ship_date_nulled, due_date_nulled, sales_changed, price_changed,
                                 sales_null, price_null, ship_before_order, customer_id_missing))
