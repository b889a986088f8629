-- Product numbers on several rows of the product dimension.
SELECT product_number, count(*) AS duplicate_count
FROM dim_products GROUP BY product_number HAVING count(*) > 1
