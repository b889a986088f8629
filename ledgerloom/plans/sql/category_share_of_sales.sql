-- Each category's revenue and share of all fact revenue.
SELECT category, total_sales, total_sales / nullif(sum(total_sales) OVER (), 0) AS share
FROM (
  SELECT p.category, CAST(coalesce(sum(f.sales_amount), 0) AS BIGINT) AS total_sales
  FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
  GROUP BY 1
) c
