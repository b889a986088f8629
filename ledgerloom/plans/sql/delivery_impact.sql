-- What each delivery file changed, from each file's last line per order and product and the one before it.
WITH versions AS (
  SELECT p.*, row_number() OVER (PARTITION BY file_name, sls_ord_num, sls_prd_key ORDER BY line_no DESC) AS nth
  FROM ({sql_parse_delivery_lines}) p
), last_lines AS (
  SELECT *, hash(sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt, sls_sales, sls_quantity, sls_price) AS content,
    dense_rank() OVER (PARTITION BY sls_ord_num, sls_prd_key ORDER BY file_name) AS version
  FROM versions WHERE nth = 1
), changes AS (
  SELECT n.file_name, e.file_name IS NULL AS is_new, n.content = e.content AS is_same,
    coalesce(n.sls_sales, 0)::BIGINT - coalesce(e.sls_sales, 0) AS change
  FROM last_lines n LEFT JOIN last_lines e
    ON n.sls_ord_num IS NOT DISTINCT FROM e.sls_ord_num AND n.sls_prd_key IS NOT DISTINCT FROM e.sls_prd_key AND e.version = n.version - 1
)
SELECT f.file_name,
  (SELECT count(*) FROM changes c WHERE c.file_name = f.file_name AND is_new) AS new_lines,
  (SELECT count(*) FROM changes c WHERE c.file_name = f.file_name AND NOT is_new AND NOT is_same) AS corrected_lines,
  (SELECT count(*) FROM changes c WHERE c.file_name = f.file_name AND NOT is_new AND is_same) AS resent_lines,
  (SELECT count(*) FROM ({sql_quarantine_delivery_lines}) q WHERE q.file_name = f.file_name) AS rejected_lines,
  (SELECT coalesce(sum(change), 0)::BIGINT FROM changes c WHERE c.file_name = f.file_name) AS sales_change
FROM (SELECT DISTINCT file_name FROM sales_extract_lines) f
