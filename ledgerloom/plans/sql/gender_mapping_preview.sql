-- Distinct raw ERP gender values next to their clean label.
SELECT DISTINCT
  gen AS gen_raw,
  CASE WHEN upper(trim(gen, ' ')) IN ('F', 'FEMALE') THEN 'Female'
       WHEN upper(trim(gen, ' ')) IN ('M', 'MALE') THEN 'Male'
       ELSE 'unknown' END AS gen
FROM erp_cust_az12
