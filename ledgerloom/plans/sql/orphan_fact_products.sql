-- Fact rows with no current product, with their customer rows.
SELECT f.*, c.customer_id, c.customer_number, c.first_name, c.last_name, c.country
FROM fact_sales f
LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
WHERE f.product_key IS NULL
