-- Offending-row counts of the gold key and referential checks.
SELECT check_name, offending_rows, offending_rows = 0 AS passed
FROM (
  SELECT 'dim_customer_key_unique' AS check_name, (SELECT count(*) FROM ({sql_dim_customer_key_unique})) AS offending_rows
  UNION ALL SELECT 'dim_product_key_unique', (SELECT count(*) FROM ({sql_dim_product_key_unique}))
  UNION ALL SELECT 'dim_customer_id_duplicates', (SELECT count(*) FROM ({sql_dim_customer_id_duplicates}))
  UNION ALL SELECT 'dim_product_number_duplicates', (SELECT count(*) FROM ({sql_dim_product_number_duplicates}))
  UNION ALL SELECT 'orphan_fact_products', (SELECT count(*) FROM ({sql_orphan_fact_products}))
  UNION ALL SELECT 'orphan_fact_customers', (SELECT count(*) FROM ({sql_orphan_fact_customers}))
) counts
