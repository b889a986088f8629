-- One row per sold product.
SELECT product_number, total_orders, total_sales, total_quantity, total_customers, first_sale_date, last_sale_date,
  CAST(12 * (year(last_sale_date) - year(first_sale_date)) + month(last_sale_date) - month(first_sale_date) AS INTEGER) AS lifespan_months,
  CAST(12 * (year({as_of}) - year(last_sale_date)) + month({as_of}) - month(last_sale_date) AS INTEGER) AS recency_months,
  avg_selling_price
FROM (
  SELECT upper(rtrim(sls_prd_key, ' ')) AS product_number,
    count(DISTINCT sls_ord_num) AS total_orders,
    CAST(coalesce(sum(sls_sales), 0) AS BIGINT) AS total_sales,
    CAST(coalesce(sum(sls_quantity), 0) AS BIGINT) AS total_quantity,
    count(DISTINCT sls_cust_id) AS total_customers,
    min(sls_order_dt) AS first_sale_date,
    max(sls_order_dt) AS last_sale_date,
    avg(CASE WHEN sls_sales IS NOT NULL AND sls_quantity > 0 THEN sls_sales / sls_quantity END) AS avg_selling_price
  FROM silver_sales WHERE sls_order_dt IS NOT NULL AND sls_prd_key IS NOT NULL
  GROUP BY 1
) a
