-- Malformed delivery-file lines with the reason they were rejected.
WITH body AS (
  SELECT file_name, line_no, line,
    string_split(CASE WHEN suffix(line, chr(13)) THEN substr(line, 1, length(line) - 1) ELSE line END, ',') AS f,
    CASE WHEN suffix(line, chr(13)) THEN substr(line, 1, length(line) - 1) ELSE line END AS content
  FROM sales_extract_lines
  WHERE line_no <> 1
), checked AS (
  SELECT file_name, line_no, line,
    CASE WHEN len(f) <> 9 THEN 'field_count'
         WHEN NOT (
              (f[3] = '' OR (regexp_full_match(f[3], '-?[0-9]+') AND try_cast(f[3] AS BIGINT) IS NOT NULL))
          AND (f[4] = '' OR (regexp_full_match(f[4], '-?[0-9]+') AND try_cast(f[4] AS INTEGER) IS NOT NULL))
          AND (f[5] = '' OR (regexp_full_match(f[5], '-?[0-9]+') AND try_cast(f[5] AS INTEGER) IS NOT NULL))
          AND (f[6] = '' OR (regexp_full_match(f[6], '-?[0-9]+') AND try_cast(f[6] AS INTEGER) IS NOT NULL))
          AND (f[7] = '' OR (regexp_full_match(f[7], '-?[0-9]+') AND try_cast(f[7] AS INTEGER) IS NOT NULL))
          AND (f[8] = '' OR (regexp_full_match(f[8], '-?[0-9]+') AND try_cast(f[8] AS INTEGER) IS NOT NULL))
          AND (f[9] = '' OR (regexp_full_match(f[9], '-?[0-9]+') AND try_cast(f[9] AS INTEGER) IS NOT NULL))
         ) THEN 'bad_integer' END AS reason
  FROM body
  WHERE content <> ''
)
SELECT file_name, line_no, line, reason FROM checked WHERE reason IS NOT NULL
