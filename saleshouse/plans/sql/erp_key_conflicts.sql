-- erp_key_conflicts
WITH demo AS (
  SELECT upper(rtrim(cid, ' ')) AS k, count(*) AS n FROM silver_demographics GROUP BY 1
), loc AS (
  SELECT upper(rtrim(cid, ' ')) AS k, count(*) AS n FROM silver_locations GROUP BY 1
), matched AS (
  SELECT c.cst_id, c.cst_key, coalesce(d.n, 0) AS demographic_rows, coalesce(l.n, 0) AS location_rows
  FROM silver_customers c
  LEFT JOIN demo d ON upper(rtrim(c.cst_key, ' ')) = d.k
  LEFT JOIN loc l ON upper(rtrim(c.cst_key, ' ')) = l.k
)
SELECT cst_id, cst_key, demographic_rows, location_rows,
       greatest(demographic_rows, 1) * greatest(location_rows, 1) AS dimension_rows
FROM matched WHERE demographic_rows > 1 OR location_rows > 1
