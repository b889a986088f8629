-- Customers and revenue by age band at the run date.
WITH c AS (
  SELECT customer_key, customer_id,
    CASE WHEN birthdate IS NULL OR birthdate > {as_of} THEN 'unknown'
         WHEN date_sub('year', birthdate, {as_of}) < 20 THEN 'under 20'
         WHEN date_sub('year', birthdate, {as_of}) < 30 THEN '20-29'
         WHEN date_sub('year', birthdate, {as_of}) < 40 THEN '30-39'
         WHEN date_sub('year', birthdate, {as_of}) < 50 THEN '40-49'
         WHEN date_sub('year', birthdate, {as_of}) < 60 THEN '50-59'
         WHEN date_sub('year', birthdate, {as_of}) < 70 THEN '60-69'
         ELSE '70 and over' END AS age_band
  FROM dim_customers
), s AS (
  SELECT customer_key, sum(sales_amount) AS sales FROM fact_sales WHERE customer_key IS NOT NULL GROUP BY 1
)
SELECT age_band, count(DISTINCT customer_id) AS customer_count, CAST(coalesce(sum(s.sales), 0) AS BIGINT) AS total_sales
FROM c LEFT JOIN s USING (customer_key)
GROUP BY 1
