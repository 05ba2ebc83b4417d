-- product_cost_changes
WITH chained AS (
  SELECT prd_key, CAST(prd_id AS BIGINT) AS prd_id, CAST(prd_start_dt AS DATE) AS prd_start_dt,
         CAST(lead(prd_start_dt) OVER versions AS DATE) - 1 AS prd_end_dt,
         CAST(coalesce(prd_cost, 0) AS INTEGER) AS prd_cost,
         CAST(lag(coalesce(prd_cost, 0)) OVER versions AS INTEGER) AS previous_cost
  FROM crm_prd_info
  WINDOW versions AS (PARTITION BY upper(rtrim(prd_key, ' ')) ORDER BY prd_start_dt NULLS FIRST, prd_id NULLS FIRST, prd_key NULLS FIRST, prd_nm NULLS FIRST, prd_cost NULLS FIRST, prd_line NULLS FIRST, prd_end_dt NULLS FIRST)
)
SELECT *, CAST(prd_cost - previous_cost AS INTEGER) AS cost_change, CASE WHEN prd_cost - previous_cost > 0 THEN 'Increase' WHEN prd_cost - previous_cost < 0 THEN 'Decrease' ELSE 'Same' END AS change_flag
FROM chained
