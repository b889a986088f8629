-- Days to ship, early and late shipments per order month.
SELECT CAST(date_trunc('month', sls_order_dt) AS DATE) AS order_month,
  count(*) AS line_count,
  avg(CASE WHEN sls_ship_dt >= sls_order_dt THEN sls_ship_dt - sls_order_dt END) AS avg_days_to_ship,
  count(*) FILTER (WHERE sls_ship_dt < sls_order_dt) AS early_ship_lines,
  count(*) FILTER (WHERE sls_due_dt IS NOT NULL AND sls_ship_dt > sls_due_dt) AS late_ship_lines
FROM silver_sales WHERE sls_order_dt IS NOT NULL
GROUP BY 1
