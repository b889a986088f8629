-- ERP categories copied with the load timestamp.
SELECT id, cat, subcat, maintenance, {loaded_at} AS dwh_create_date
FROM erp_px_cat_g1v2
