-- Products ranked by revenue with cumulative share and the first-80% flag.
SELECT product_number, sales_rank, total_sales,
  cum / nullif(grand, 0) AS cumulative_share,
  (cum - total_sales) / nullif(grand, 0) < 0.8 AS in_top80
FROM (
  SELECT product_number, total_sales,
    row_number() OVER (ORDER BY total_sales DESC, product_number ASC) AS sales_rank,
    sum(total_sales) OVER (ORDER BY total_sales DESC, product_number ASC ROWS UNBOUNDED PRECEDING) AS cum,
    sum(total_sales) OVER () AS grand
  FROM (SELECT upper(rtrim(sls_prd_key, ' ')) AS product_number, CAST(coalesce(sum(sls_sales), 0) AS BIGINT) AS total_sales
        FROM silver_sales WHERE sls_prd_key IS NOT NULL GROUP BY 1) p
) r
