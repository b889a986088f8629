-- The five best-selling products by revenue in each category.
SELECT category, CAST(sales_rank AS INTEGER) AS sales_rank, product_number, total_sales FROM (
  SELECT category, product_number, total_sales,
    row_number() OVER (PARTITION BY category ORDER BY total_sales DESC, product_number ASC NULLS FIRST) AS sales_rank
  FROM (
    SELECT p.category, p.product_number, CAST(coalesce(sum(f.sales_amount), 0) AS BIGINT) AS total_sales
    FROM fact_sales f JOIN dim_products p ON f.product_key = p.product_key
    WHERE p.category IS NOT NULL
    GROUP BY 1, 2
  ) t
) r WHERE sales_rank <= 5
