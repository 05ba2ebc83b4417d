-- silver_locations
SELECT * FROM silver_locations
