-- dim_product_info
SELECT * FROM dim_product_info
