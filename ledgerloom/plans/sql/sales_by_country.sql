-- Revenue, customers and fact rows per customer country.
SELECT c.country, CAST(coalesce(sum(f.sales_amount), 0) AS BIGINT) AS total_sales,
  count(DISTINCT c.customer_id) AS customer_count, count(*) AS line_count
FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
GROUP BY 1
