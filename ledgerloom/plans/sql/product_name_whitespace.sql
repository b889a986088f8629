-- Silver product versions whose name has leading or trailing spaces.
SELECT prd_id, cat_id, prd_key, prd_nm, prd_cost, prd_line, prd_start_dt, prd_end_dt
FROM silver_products
WHERE prd_nm <> trim(prd_nm, ' ')
