-- Distinct silver countries, ascending.
SELECT DISTINCT cntry
FROM silver_locations
ORDER BY cntry NULLS FIRST
