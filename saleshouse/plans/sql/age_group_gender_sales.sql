-- age_group_gender_sales
WITH lines AS (
  SELECT f.customer_key, f.sales_order_number, f.total_sales, year(p.as_of) - year(d.birth_date) AS age, d.gender
  FROM fact_sales f
  LEFT JOIN dim_customer_info d ON f.customer_key = d.customer_key
  CROSS JOIN params p
  WHERE f.sales_order_date IS NOT NULL
)
SELECT CASE WHEN age < 20 THEN 'Under 20' WHEN age BETWEEN 20 AND 30 THEN '20-30' WHEN age BETWEEN 31 AND 40 THEN '30-40' WHEN age BETWEEN 41 AND 50 THEN '40-50' ELSE '60 and above' END AS age_group, gender, count(DISTINCT customer_key) AS customers,
       count(DISTINCT sales_order_number) AS orders, CAST(sum(total_sales) AS BIGINT) AS total_sales
FROM lines GROUP BY 1, 2
