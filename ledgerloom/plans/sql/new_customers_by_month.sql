-- Customers placing their first order per month, with the running total.
SELECT first_order_month, new_customers,
  CAST(sum(new_customers) OVER (ORDER BY first_order_month ROWS UNBOUNDED PRECEDING) AS BIGINT) AS cumulative_customers
FROM (
  SELECT CAST(date_trunc('month', f) AS DATE) AS first_order_month, count(*) AS new_customers
  FROM (SELECT sls_cust_id, min(sls_order_dt) AS f FROM silver_sales
        WHERE sls_order_dt IS NOT NULL AND sls_cust_id IS NOT NULL GROUP BY 1) c
  GROUP BY 1
) m
