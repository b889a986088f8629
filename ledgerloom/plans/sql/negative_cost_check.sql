-- Silver product versions with a negative or missing cost.
SELECT prd_id, prd_key, prd_cost
FROM silver_products
WHERE prd_cost < 0 OR prd_cost IS NULL
