-- Cumulative revenue within each year by month, with average price and its running mean.
SELECT order_month, total_sales,
  CAST(sum(coalesce(total_sales, 0)) OVER (PARTITION BY year(order_month) ORDER BY order_month ROWS UNBOUNDED PRECEDING) AS BIGINT) AS running_total_sales,
  avg_price,
  avg(avg_price) OVER (PARTITION BY year(order_month) ORDER BY order_month ROWS UNBOUNDED PRECEDING) AS moving_avg_price
FROM (
  SELECT CAST(date_trunc('month', sls_order_dt) AS DATE) AS order_month,
    CAST(sum(sls_sales) AS BIGINT) AS total_sales,
    avg(sls_price) AS avg_price
  FROM silver_sales WHERE sls_order_dt IS NOT NULL GROUP BY 1
) m
