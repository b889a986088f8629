-- One row per buying customer.
SELECT a.customer_id, c.cst_key AS customer_number, total_orders, total_sales, total_quantity, total_products,
  first_order_date, last_order_date,
  CAST(12 * (year(last_order_date) - year(first_order_date)) + month(last_order_date) - month(first_order_date) AS INTEGER) AS lifespan_months,
  CAST(12 * (year({as_of}) - year(last_order_date)) + month({as_of}) - month(last_order_date) AS INTEGER) AS recency_months,
  CASE WHEN total_orders > 0 THEN total_sales / total_orders END AS avg_order_value,
  CASE WHEN 12 * (year(last_order_date) - year(first_order_date)) + month(last_order_date) - month(first_order_date) = 0
       THEN CAST(total_sales AS DOUBLE)
       ELSE total_sales / (12 * (year(last_order_date) - year(first_order_date)) + month(last_order_date) - month(first_order_date)) END AS avg_monthly_spend
FROM (
  SELECT sls_cust_id AS customer_id,
    count(DISTINCT sls_ord_num) AS total_orders,
    CAST(coalesce(sum(sls_sales), 0) AS BIGINT) AS total_sales,
    CAST(coalesce(sum(sls_quantity), 0) AS BIGINT) AS total_quantity,
    count(DISTINCT upper(rtrim(sls_prd_key, ' '))) AS total_products,
    min(sls_order_dt) AS first_order_date,
    max(sls_order_dt) AS last_order_date
  FROM silver_sales WHERE sls_order_dt IS NOT NULL AND sls_cust_id IS NOT NULL
  GROUP BY 1
) a LEFT JOIN silver_customers c ON c.cst_id = a.customer_id
