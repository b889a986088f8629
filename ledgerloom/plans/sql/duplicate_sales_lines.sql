-- Raw sales lines delivered more than once, with their number of copies.
SELECT *, count(*) AS copies
FROM crm_sales_details
GROUP BY ALL
HAVING count(*) > 1
