-- Valid delivery-file lines as typed sales rows.
WITH body AS (
  SELECT file_name, line_no,
    string_split(CASE WHEN suffix(line, chr(13)) THEN substr(line, 1, length(line) - 1) ELSE line END, ',') AS f,
    CASE WHEN suffix(line, chr(13)) THEN substr(line, 1, length(line) - 1) ELSE line END AS content
  FROM sales_extract_lines
  WHERE line_no <> 1
)
SELECT
  nullif(f[1], '') AS sls_ord_num,
  nullif(f[2], '') AS sls_prd_key,
  CAST(nullif(f[3], '') AS BIGINT) AS sls_cust_id,
  CAST(nullif(f[4], '') AS INTEGER) AS sls_order_dt,
  CAST(nullif(f[5], '') AS INTEGER) AS sls_ship_dt,
  CAST(nullif(f[6], '') AS INTEGER) AS sls_due_dt,
  CAST(nullif(f[7], '') AS INTEGER) AS sls_sales,
  CAST(nullif(f[8], '') AS INTEGER) AS sls_quantity,
  CAST(nullif(f[9], '') AS INTEGER) AS sls_price,
  file_name, line_no
FROM body
WHERE content <> '' AND len(f) = 9
  AND (f[3] = '' OR (regexp_full_match(f[3], '-?[0-9]+') AND try_cast(f[3] AS BIGINT) IS NOT NULL))
  AND (f[4] = '' OR (regexp_full_match(f[4], '-?[0-9]+') AND try_cast(f[4] AS INTEGER) IS NOT NULL))
  AND (f[5] = '' OR (regexp_full_match(f[5], '-?[0-9]+') AND try_cast(f[5] AS INTEGER) IS NOT NULL))
  AND (f[6] = '' OR (regexp_full_match(f[6], '-?[0-9]+') AND try_cast(f[6] AS INTEGER) IS NOT NULL))
  AND (f[7] = '' OR (regexp_full_match(f[7], '-?[0-9]+') AND try_cast(f[7] AS INTEGER) IS NOT NULL))
  AND (f[8] = '' OR (regexp_full_match(f[8], '-?[0-9]+') AND try_cast(f[8] AS INTEGER) IS NOT NULL))
  AND (f[9] = '' OR (regexp_full_match(f[9], '-?[0-9]+') AND try_cast(f[9] AS INTEGER) IS NOT NULL))
