-- Distinct order days per customer and the mean and longest gap between them.
SELECT customer_id, count(*) AS order_days, avg(gap) AS avg_gap_days, CAST(max(gap) AS INTEGER) AS max_gap_days
FROM (
  SELECT customer_id, d - lag(d) OVER (PARTITION BY customer_id ORDER BY d) AS gap
  FROM (SELECT DISTINCT sls_cust_id AS customer_id, sls_order_dt AS d FROM silver_sales
        WHERE sls_order_dt IS NOT NULL AND sls_cust_id IS NOT NULL) t
) g
GROUP BY 1
