-- customer_dedup_audit
WITH per_id AS (
  SELECT cst_id, count(*) AS raw_rows FROM crm_cust_info WHERE cst_id IS NOT NULL GROUP BY cst_id HAVING count(*) > 1
), distinct_rows AS (
  SELECT cst_id, count(*) AS distinct_rows
  FROM (SELECT DISTINCT * FROM crm_cust_info WHERE cst_id IS NOT NULL) d GROUP BY cst_id
)
SELECT CAST(p.cst_id AS BIGINT) AS cst_id, p.raw_rows, d.distinct_rows, s.cst_create_date AS kept_create_date,
       p.raw_rows - 1 AS dropped_rows
FROM per_id p
JOIN distinct_rows d ON p.cst_id = d.cst_id
JOIN silver_customers s ON p.cst_id = s.cst_id
