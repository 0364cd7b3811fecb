WITH RECURSIVE missing AS (
  SELECT DISTINCT module FROM ir_model_data
  WHERE module IS NOT NULL AND module NOT IN (SELECT name FROM ir_module_module)),
owned AS (
  SELECT model, res_id AS id FROM ir_model_data
  WHERE model IN ('ir.ui.view', 'ir.model.fields', 'ir.default') AND res_id IS NOT NULL
  GROUP BY model, res_id HAVING bool_and(coalesce(module IN (SELECT module FROM missing), false))),
views(id) AS (
  SELECT id FROM ir_ui_view WHERE id IN (SELECT id FROM owned WHERE model = 'ir.ui.view')
  UNION SELECT v.id FROM ir_ui_view v JOIN views p ON v.inherit_id = p.id),
fields AS (
  SELECT id FROM ir_model_fields WHERE id IN (SELECT id FROM owned WHERE model = 'ir.model.fields')),
defaults AS (
  SELECT id FROM ir_default WHERE id IN (SELECT id FROM owned WHERE model = 'ir.default')
                               OR field_id IN (SELECT id FROM fields)),
gone AS (SELECT 'ir.ui.view' AS model, id FROM views UNION ALL SELECT 'ir.model.fields', id FROM fields
         UNION ALL SELECT 'ir.default', id FROM defaults)
SELECT replace(model, '.', '_') AS table_name, id, count(*) AS copies FROM gone GROUP BY ALL
UNION ALL
SELECT 'ir_model_data', d.id, count(*) FROM ir_model_data d
WHERE d.module IN (SELECT module FROM missing)
   OR EXISTS (SELECT 1 FROM gone g WHERE g.model = d.model AND g.id = d.res_id)
GROUP BY d.id
