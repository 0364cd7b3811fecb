SELECT DISTINCT id, module, name, date_init, date_update,
       CASE WHEN date_init IS NULL OR date_update IS NULL THEN 'missing_date' ELSE 'update_before_init' END AS problem
FROM ir_model_data
WHERE date_init IS NULL OR date_update IS NULL OR date_update < date_init
