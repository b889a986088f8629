-- Silver product versions whose validity ends before it starts.
SELECT prd_id, cat_id, prd_key, prd_nm, prd_cost, prd_line, prd_start_dt, prd_end_dt
FROM silver_products
WHERE prd_end_dt < prd_start_dt
