-- Yearly revenue per product against its average year and its previous year.
WITH y AS (
  SELECT CAST(year(sls_order_dt) AS INTEGER) AS order_year, upper(rtrim(sls_prd_key, ' ')) AS product_number,
    CAST(sum(sls_sales) AS BIGINT) AS current_sales
  FROM silver_sales
  WHERE sls_order_dt IS NOT NULL AND sls_prd_key IS NOT NULL
  GROUP BY 1, 2
)
SELECT y.order_year, y.product_number, y.current_sales,
  avg(y.current_sales) OVER (PARTITION BY y.product_number) AS avg_sales,
  p.current_sales AS prev_year_sales,
  y.current_sales - p.current_sales AS diff_prev
FROM y LEFT JOIN y p ON p.product_number = y.product_number AND p.order_year = y.order_year - 1
