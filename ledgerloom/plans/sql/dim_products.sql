-- Product dimension: current versions with their category, numbered by start date and short key.
SELECT
  row_number() OVER (
    ORDER BY start_date NULLS FIRST, product_number NULLS FIRST, product_id NULLS FIRST,
             product_name NULLS FIRST, category_id NULLS FIRST, category NULLS FIRST,
             subcategory NULLS FIRST, maintenance NULLS FIRST, cost NULLS FIRST, product_line NULLS FIRST
  ) AS product_key,
  *
FROM (
  SELECT
    p.prd_id AS product_id,
    p.prd_key AS product_number,
    p.prd_nm AS product_name,
    p.cat_id AS category_id,
    k.cat AS category,
    k.subcat AS subcategory,
    k.maintenance AS maintenance,
    p.prd_cost AS cost,
    p.prd_line AS product_line,
    p.prd_start_dt AS start_date
  FROM silver_products p
  LEFT JOIN silver_categories k ON upper(rtrim(p.cat_id, ' ')) = upper(rtrim(k.id, ' '))
  WHERE p.prd_end_dt IS NULL
) rows_
