-- Revenue, units, orders and active customers per calendar month.
SELECT CAST(date_trunc('month', sls_order_dt) AS DATE) AS order_month,
  CAST(sum(sls_sales) AS BIGINT) AS total_sales,
  CAST(sum(sls_quantity) AS BIGINT) AS total_quantity,
  count(DISTINCT sls_ord_num) AS order_count,
  count(DISTINCT sls_cust_id) AS customer_count
FROM silver_sales WHERE sls_order_dt IS NOT NULL
GROUP BY 1
