-- Yearly revenue, units and fact rows per product line.
SELECT CAST(year(f.order_date) AS INTEGER) AS order_year, p.product_line,
  CAST(coalesce(sum(f.sales_amount), 0) AS BIGINT) AS total_sales,
  CAST(coalesce(sum(f.quantity), 0) AS BIGINT) AS total_quantity,
  count(*) AS line_count
FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
WHERE f.order_date IS NOT NULL
GROUP BY 1, 2
