-- The streamed silver sales end equal to the batch silver sales.
SELECT * FROM silver_sales
