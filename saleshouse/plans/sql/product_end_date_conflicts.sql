-- product_end_date_conflicts
WITH rebuilt AS (
  SELECT CAST(prd_id AS BIGINT) AS prd_id, prd_key, CAST(prd_start_dt AS DATE) AS start_date,
         CAST(prd_end_dt AS DATE) AS source_end_date,
         CAST(lead(prd_start_dt) OVER (PARTITION BY upper(rtrim(prd_key, ' ')) ORDER BY prd_start_dt NULLS FIRST, prd_id NULLS FIRST, prd_key NULLS FIRST, prd_nm NULLS FIRST, prd_cost NULLS FIRST, prd_line NULLS FIRST, prd_end_dt NULLS FIRST) AS DATE) - 1 AS rebuilt_end_date
  FROM crm_prd_info
)
SELECT *, CASE WHEN source_end_date < start_date THEN 'inverted'
               WHEN rebuilt_end_date IS NULL THEN 'closed_but_latest'
               WHEN source_end_date IS NULL THEN 'open_but_superseded'
               ELSE 'different' END AS issue
FROM rebuilt WHERE source_end_date IS DISTINCT FROM rebuilt_end_date
