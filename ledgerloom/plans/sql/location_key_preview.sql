-- ERP location keys without hyphens next to the raw country.
SELECT replace(cid, '-', '') AS cid, cntry
FROM erp_loc_a101
