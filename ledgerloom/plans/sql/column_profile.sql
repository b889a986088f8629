-- Rows, NULLs, blanks and distinct values of every raw column.
SELECT 'crm_cust_info' AS table_name, 'cst_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE cst_id IS NULL) AS null_count, CAST(0 AS BIGINT) AS blank_count, count(DISTINCT cst_id) AS distinct_count FROM crm_cust_info
UNION ALL
SELECT 'crm_cust_info' AS table_name, 'cst_key' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE cst_key IS NULL) AS null_count, CAST(count(*) FILTER (WHERE trim(cst_key, ' ') = '') AS BIGINT) AS blank_count, count(DISTINCT cst_key) AS distinct_count FROM crm_cust_info
UNION ALL
SELECT 'crm_cust_info' AS table_name, 'cst_firstname' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE cst_firstname IS NULL) AS null_count, CAST(count(*) FILTER (WHERE trim(cst_firstname, ' ') = '') AS BIGINT) AS blank_count, count(DISTINCT cst_firstname) AS distinct_count FROM crm_cust_info
UNION ALL
SELECT 'crm_cust_info' AS table_name, 'cst_lastname' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE cst_lastname IS NULL) AS null_count, CAST(count(*) FILTER (WHERE trim(cst_lastname, ' ') = '') AS BIGINT) AS blank_count, count(DISTINCT cst_lastname) AS distinct_count FROM crm_cust_info
UNION ALL
SELECT 'crm_cust_info' AS table_name, 'cst_marital_status' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE cst_marital_status IS NULL) AS null_count, CAST(count(*) FILTER (WHERE trim(cst_marital_status, ' ') = '') AS BIGINT) AS blank_count, count(DISTINCT cst_marital_status) AS distinct_count FROM crm_cust_info
UNION ALL
SELECT 'crm_cust_info' AS table_name, 'cst_gndr' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE cst_gndr IS NULL) AS null_count, CAST(count(*) FILTER (WHERE trim(cst_gndr, ' ') = '') AS BIGINT) AS blank_count, count(DISTINCT cst_gndr) AS distinct_count FROM crm_cust_info
UNION ALL
SELECT 'crm_cust_info' AS table_name, 'cst_create_date' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE cst_create_date IS NULL) AS null_count, CAST(0 AS BIGINT) AS blank_count, count(DISTINCT cst_create_date) AS distinct_count FROM crm_cust_info
UNION ALL
SELECT 'crm_prd_info' AS table_name, 'prd_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE prd_id IS NULL) AS null_count, CAST(0 AS BIGINT) AS blank_count, count(DISTINCT prd_id) AS distinct_count FROM crm_prd_info
UNION ALL
SELECT 'crm_prd_info' AS table_name, 'prd_key' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE prd_key IS NULL) AS null_count, CAST(count(*) FILTER (WHERE trim(prd_key, ' ') = '') AS BIGINT) AS blank_count, count(DISTINCT prd_key) AS distinct_count FROM crm_prd_info
UNION ALL
SELECT 'crm_prd_info' AS table_name, 'prd_nm' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE prd_nm IS NULL) AS null_count, CAST(count(*) FILTER (WHERE trim(prd_nm, ' ') = '') AS BIGINT) AS blank_count, count(DISTINCT prd_nm) AS distinct_count FROM crm_prd_info
UNION ALL
SELECT 'crm_prd_info' AS table_name, 'prd_cost' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE prd_cost IS NULL) AS null_count, CAST(0 AS BIGINT) AS blank_count, count(DISTINCT prd_cost) AS distinct_count FROM crm_prd_info
UNION ALL
SELECT 'crm_prd_info' AS table_name, 'prd_line' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE prd_line IS NULL) AS null_count, CAST(count(*) FILTER (WHERE trim(prd_line, ' ') = '') AS BIGINT) AS blank_count, count(DISTINCT prd_line) AS distinct_count FROM crm_prd_info
UNION ALL
SELECT 'crm_prd_info' AS table_name, 'prd_start_dt' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE prd_start_dt IS NULL) AS null_count, CAST(0 AS BIGINT) AS blank_count, count(DISTINCT prd_start_dt) AS distinct_count FROM crm_prd_info
UNION ALL
SELECT 'crm_prd_info' AS table_name, 'prd_end_dt' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE prd_end_dt IS NULL) AS null_count, CAST(0 AS BIGINT) AS blank_count, count(DISTINCT prd_end_dt) AS distinct_count FROM crm_prd_info
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_ord_num' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE sls_ord_num IS NULL) AS null_count, CAST(count(*) FILTER (WHERE trim(sls_ord_num, ' ') = '') AS BIGINT) AS blank_count, count(DISTINCT sls_ord_num) AS distinct_count FROM crm_sales_details
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_prd_key' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE sls_prd_key IS NULL) AS null_count, CAST(count(*) FILTER (WHERE trim(sls_prd_key, ' ') = '') AS BIGINT) AS blank_count, count(DISTINCT sls_prd_key) AS distinct_count FROM crm_sales_details
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_cust_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE sls_cust_id IS NULL) AS null_count, CAST(0 AS BIGINT) AS blank_count, count(DISTINCT sls_cust_id) AS distinct_count FROM crm_sales_details
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_order_dt' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE sls_order_dt IS NULL) AS null_count, CAST(0 AS BIGINT) AS blank_count, count(DISTINCT sls_order_dt) AS distinct_count FROM crm_sales_details
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_ship_dt' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE sls_ship_dt IS NULL) AS null_count, CAST(0 AS BIGINT) AS blank_count, count(DISTINCT sls_ship_dt) AS distinct_count FROM crm_sales_details
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_due_dt' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE sls_due_dt IS NULL) AS null_count, CAST(0 AS BIGINT) AS blank_count, count(DISTINCT sls_due_dt) AS distinct_count FROM crm_sales_details
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_sales' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE sls_sales IS NULL) AS null_count, CAST(0 AS BIGINT) AS blank_count, count(DISTINCT sls_sales) AS distinct_count FROM crm_sales_details
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_quantity' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE sls_quantity IS NULL) AS null_count, CAST(0 AS BIGINT) AS blank_count, count(DISTINCT sls_quantity) AS distinct_count FROM crm_sales_details
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_price' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE sls_price IS NULL) AS null_count, CAST(0 AS BIGINT) AS blank_count, count(DISTINCT sls_price) AS distinct_count FROM crm_sales_details
UNION ALL
SELECT 'erp_loc_a101' AS table_name, 'cid' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE cid IS NULL) AS null_count, CAST(count(*) FILTER (WHERE trim(cid, ' ') = '') AS BIGINT) AS blank_count, count(DISTINCT cid) AS distinct_count FROM erp_loc_a101
UNION ALL
SELECT 'erp_loc_a101' AS table_name, 'cntry' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE cntry IS NULL) AS null_count, CAST(count(*) FILTER (WHERE trim(cntry, ' ') = '') AS BIGINT) AS blank_count, count(DISTINCT cntry) AS distinct_count FROM erp_loc_a101
UNION ALL
SELECT 'erp_cust_az12' AS table_name, 'cid' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE cid IS NULL) AS null_count, CAST(count(*) FILTER (WHERE trim(cid, ' ') = '') AS BIGINT) AS blank_count, count(DISTINCT cid) AS distinct_count FROM erp_cust_az12
UNION ALL
SELECT 'erp_cust_az12' AS table_name, 'bdate' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE bdate IS NULL) AS null_count, CAST(0 AS BIGINT) AS blank_count, count(DISTINCT bdate) AS distinct_count FROM erp_cust_az12
UNION ALL
SELECT 'erp_cust_az12' AS table_name, 'gen' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE gen IS NULL) AS null_count, CAST(count(*) FILTER (WHERE trim(gen, ' ') = '') AS BIGINT) AS blank_count, count(DISTINCT gen) AS distinct_count FROM erp_cust_az12
UNION ALL
SELECT 'erp_px_cat_g1v2' AS table_name, 'id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE id IS NULL) AS null_count, CAST(count(*) FILTER (WHERE trim(id, ' ') = '') AS BIGINT) AS blank_count, count(DISTINCT id) AS distinct_count FROM erp_px_cat_g1v2
UNION ALL
SELECT 'erp_px_cat_g1v2' AS table_name, 'cat' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE cat IS NULL) AS null_count, CAST(count(*) FILTER (WHERE trim(cat, ' ') = '') AS BIGINT) AS blank_count, count(DISTINCT cat) AS distinct_count FROM erp_px_cat_g1v2
UNION ALL
SELECT 'erp_px_cat_g1v2' AS table_name, 'subcat' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE subcat IS NULL) AS null_count, CAST(count(*) FILTER (WHERE trim(subcat, ' ') = '') AS BIGINT) AS blank_count, count(DISTINCT subcat) AS distinct_count FROM erp_px_cat_g1v2
UNION ALL
SELECT 'erp_px_cat_g1v2' AS table_name, 'maintenance' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE maintenance IS NULL) AS null_count, CAST(count(*) FILTER (WHERE trim(maintenance, ' ') = '') AS BIGINT) AS blank_count, count(DISTINCT maintenance) AS distinct_count FROM erp_px_cat_g1v2
