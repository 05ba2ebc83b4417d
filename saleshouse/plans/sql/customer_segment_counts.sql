-- customer_segment_counts
SELECT customer_segment, count(customer_key) AS customer_count
FROM customer_spending GROUP BY 1
