-- Distinct raw birth dates before 1924-01-01 or after the run date.
SELECT DISTINCT bdate
FROM erp_cust_az12
WHERE bdate < DATE '1924-01-01' OR bdate > {as_of}
