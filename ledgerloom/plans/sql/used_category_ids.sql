-- Raw category ids that some silver product version refers to.
SELECT DISTINCT id
FROM erp_px_cat_g1v2
WHERE id IS NOT NULL
  AND upper(rtrim(id, ' ')) IN (SELECT upper(rtrim(cat_id, ' ')) FROM silver_products WHERE cat_id IS NOT NULL)
