-- VIP, Regular or New by history length and spend.
SELECT customer_id,
  CASE WHEN lifespan_months >= 12 AND total_sales > 5000 THEN 'VIP'
       WHEN lifespan_months >= 12 THEN 'Regular' ELSE 'New' END AS segment,
  total_sales, lifespan_months
FROM ({sql_customer_report}) r
