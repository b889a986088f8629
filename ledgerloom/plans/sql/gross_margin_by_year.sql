-- Yearly revenue, matched revenue, cost at the valid version's cost, and margin.
SELECT order_year, revenue, matched_revenue, cost, matched_revenue - cost AS margin FROM (
  SELECT CAST(year(sls_order_dt) AS INTEGER) AS order_year,
    CAST(coalesce(sum(sls_sales), 0) AS BIGINT) AS revenue,
    CAST(coalesce(sum(CASE WHEN prd_id IS NOT NULL THEN sls_sales END), 0) AS BIGINT) AS matched_revenue,
    CAST(coalesce(sum(CAST(sls_quantity AS BIGINT) * prd_cost), 0) AS BIGINT) AS cost
  FROM ({sql_sales_by_product_version}) v
  WHERE sls_order_dt IS NOT NULL
  GROUP BY 1
) y
