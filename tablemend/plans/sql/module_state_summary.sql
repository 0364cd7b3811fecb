WITH per_state AS (SELECT DISTINCT name, state FROM ir_module_module)
SELECT m.state, m.modules,
       coalesce((SELECT count(*) FROM ir_model_data d JOIN per_state p ON d.module = p.name WHERE p.state IS NOT DISTINCT FROM m.state), 0) AS records,
       coalesce((SELECT count(*) FROM ir_model_data d JOIN per_state p ON d.module = p.name WHERE p.state IS NOT DISTINCT FROM m.state AND d.model = 'ir.ui.view'), 0) AS views
FROM (SELECT state, count(*) AS modules FROM ir_module_module GROUP BY state) m
