-- Distinct CRM and ERP gender combinations with the resolved value.
SELECT DISTINCT
  c.cst_gndr,
  d.gen,
  coalesce(nullif(c.cst_gndr, 'unknown'), d.gen, 'unknown') AS new_gen
FROM silver_customers c
LEFT JOIN silver_demographics d ON upper(rtrim(c.cst_key, ' ')) = upper(rtrim(d.cid, ' '))
ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
