-- Order lines per product sales key whose dates or amounts the silver rules null or change.
WITH per_key AS (
  SELECT min(sls_prd_key) AS sls_prd_key, count(*) AS lines,
         count(*) FILTER (WHERE (raw_order_dt IS NOT NULL AND sls_order_dt IS NULL)
                             OR (raw_ship_dt IS NOT NULL AND sls_ship_dt IS NULL)
                             OR (raw_due_dt IS NOT NULL AND sls_due_dt IS NULL)
                             OR raw_sales IS DISTINCT FROM sls_sales
                             OR raw_price IS DISTINCT FROM sls_price) AS repaired_lines,
         count(*) FILTER (WHERE sls_sales IS NULL AND raw_price IS NOT NULL AND sls_quantity IS NOT NULL) AS too_large_lines
  FROM sales_raw_clean
  GROUP BY upper(rtrim(sls_prd_key, ' '))
)
SELECT sls_prd_key, lines, repaired_lines, too_large_lines,
       sign(x) * floor(abs(x) * 100.0 + 0.5) / 100.0 AS repaired_pct
FROM (SELECT *, CAST(repaired_lines AS DOUBLE) * 100.0 / NULLIF(CAST(lines AS DOUBLE), 0.0) AS x FROM per_key) ratio
