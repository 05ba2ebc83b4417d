-- customer_dimension_profile
WITH dims AS (
  SELECT country, gender, marital_status, CASE WHEN (year(p.as_of) - year(d.birth_date)) < 20 THEN 'Under 20' WHEN (year(p.as_of) - year(d.birth_date)) BETWEEN 20 AND 30 THEN '20-30' WHEN (year(p.as_of) - year(d.birth_date)) BETWEEN 31 AND 40 THEN '30-40' WHEN (year(p.as_of) - year(d.birth_date)) BETWEEN 41 AND 50 THEN '40-50' ELSE '60 and above' END AS age_group
  FROM dim_customer_info d CROSS JOIN params p
)
SELECT 'country' AS attribute, country AS value, count(*) AS customers FROM dims GROUP BY country
UNION ALL SELECT 'gender', gender, count(*) FROM dims GROUP BY gender
UNION ALL SELECT 'marital_status', marital_status, count(*) FROM dims GROUP BY marital_status
UNION ALL SELECT 'age_group', age_group, count(*) FROM dims GROUP BY age_group
