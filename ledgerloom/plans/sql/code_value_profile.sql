-- Distinct values of the coded columns after cleaning.
SELECT DISTINCT 'crm_cust_info' AS table_name, 'cst_marital_status' AS column_name, cst_marital_status AS value FROM silver_customers
UNION ALL SELECT DISTINCT 'crm_cust_info', 'cst_gndr', cst_gndr FROM silver_customers
UNION ALL SELECT DISTINCT 'crm_prd_info', 'prd_line', prd_line FROM silver_products
UNION ALL SELECT DISTINCT 'erp_cust_az12', 'gen', gen FROM silver_demographics
UNION ALL SELECT DISTINCT 'erp_loc_a101', 'cntry', cntry FROM silver_locations
UNION ALL SELECT DISTINCT 'erp_px_cat_g1v2', 'maintenance', maintenance FROM erp_px_cat_g1v2
