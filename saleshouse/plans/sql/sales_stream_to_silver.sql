-- The cleaned order lines, one per bronze line.
SELECT * FROM silver_sales
