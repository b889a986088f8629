-- Current products without a sale in the twelve months before the run date.
SELECT p.product_key, p.product_number, p.product_name, p.category,
  (SELECT max(s.sls_order_dt) FROM silver_sales s
    WHERE s.sls_order_dt IS NOT NULL AND upper(rtrim(s.sls_prd_key, ' ')) = upper(rtrim(p.product_number, ' '))) AS last_sale_date
FROM dim_products p
WHERE NOT EXISTS (
  SELECT 1 FROM silver_sales s
  WHERE upper(rtrim(s.sls_prd_key, ' ')) = upper(rtrim(p.product_number, ' '))
    AND s.sls_order_dt > CAST({as_of} - INTERVAL 12 MONTH AS DATE) AND s.sls_order_dt <= {as_of}
)
