-- ERP locations: hyphens removed from the key, country standardised.
SELECT
  replace(cid, '-', '') AS cid,
  CASE WHEN cntry IS NULL OR trim(cntry, ' ') = '' THEN 'unknown'
       WHEN upper(trim(cntry, ' ')) = 'DE' THEN 'Germany'
       WHEN upper(trim(cntry, ' ')) IN ('US', 'USA') THEN 'United States'
       ELSE trim(cntry, ' ') END AS cntry,
  {loaded_at} AS dwh_create_date
FROM erp_loc_a101
