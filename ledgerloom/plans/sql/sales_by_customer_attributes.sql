-- Revenue, customers and orders by gender and marital status.
SELECT c.gender, c.marital_status, CAST(coalesce(sum(f.sales_amount), 0) AS BIGINT) AS total_sales,
  count(DISTINCT c.customer_id) AS customer_count, count(DISTINCT f.order_number) AS order_count
FROM fact_sales f JOIN dim_customers c ON f.customer_key = c.customer_key
GROUP BY 1, 2
