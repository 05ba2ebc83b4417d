-- dim_customer_info
SELECT * FROM dim_customer_info
