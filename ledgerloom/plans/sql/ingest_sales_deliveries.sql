-- One row per (order, product): the line of the last file holding it, highest line number.
SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt, sls_sales,
  sls_quantity, sls_price, file_name, line_no
FROM (
  SELECT *, row_number() OVER (PARTITION BY sls_ord_num, sls_prd_key ORDER BY file_name DESC, line_no DESC) AS rn
  FROM ({sql_parse_delivery_lines}) p
) r
WHERE rn = 1
