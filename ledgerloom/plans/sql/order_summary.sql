-- One row per sales order.
SELECT sls_ord_num AS order_number, count(*) AS line_count, count(DISTINCT sls_cust_id) AS customer_count,
  min(sls_order_dt) AS order_date, CAST(sum(sls_sales) AS BIGINT) AS total_sales,
  CAST(sum(sls_quantity) AS BIGINT) AS total_quantity
FROM silver_sales WHERE sls_ord_num IS NOT NULL
GROUP BY 1
