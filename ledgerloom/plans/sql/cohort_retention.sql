-- Active customers per acquisition cohort and month offset, with cohort size.
WITH active AS (
  SELECT DISTINCT sls_cust_id, CAST(date_trunc('month', sls_order_dt) AS DATE) AS m
  FROM silver_sales WHERE sls_order_dt IS NOT NULL AND sls_cust_id IS NOT NULL
), cohort AS (
  SELECT sls_cust_id, min(m) AS cohort_month FROM active GROUP BY 1
)
SELECT c.cohort_month,
  CAST(12 * (year(a.m) - year(c.cohort_month)) + month(a.m) - month(c.cohort_month) AS INTEGER) AS month_offset,
  count(*) AS active_customers,
  (SELECT count(*) FROM cohort c2 WHERE c2.cohort_month = c.cohort_month) AS cohort_size
FROM active a JOIN cohort c USING (sls_cust_id)
GROUP BY 1, 2
