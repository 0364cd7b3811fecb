SELECT CAST(timezone('UTC', date_update) AS DATE) AS day, count(*) AS updates
FROM ir_model_data WHERE date_update IS NOT NULL GROUP BY 1
