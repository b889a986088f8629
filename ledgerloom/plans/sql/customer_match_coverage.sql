-- Customers by number of matching demographics and location rows.
SELECT demographics_matches, location_matches, count(*) AS customers
FROM (
  SELECT
    (SELECT count(*) FROM silver_demographics d WHERE upper(rtrim(d.cid, ' ')) = upper(rtrim(c.cst_key, ' '))) AS demographics_matches,
    (SELECT count(*) FROM silver_locations l WHERE upper(rtrim(l.cid, ' ')) = upper(rtrim(c.cst_key, ' '))) AS location_matches
  FROM silver_customers c
) m
GROUP BY 1, 2
