-- Fact rows with no known customer, with their product row.
SELECT f.*, p.product_number, p.product_name
FROM fact_sales f
LEFT JOIN dim_products p ON f.product_key = p.product_key
WHERE f.customer_key IS NULL
