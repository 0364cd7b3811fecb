SELECT module, count(*) AS records, count(*) FILTER (WHERE model = 'ir.ui.view') AS views
FROM ir_model_data
WHERE module IS NOT NULL AND module NOT IN (SELECT name FROM ir_module_module WHERE name IS NOT NULL)
GROUP BY module
