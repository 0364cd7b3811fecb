WITH targets AS (
  SELECT 'ir.module.module' AS model, id FROM ir_module_module
  UNION SELECT 'ir.model.data', id FROM ir_model_data UNION SELECT 'ir.ui.view', id FROM ir_ui_view
  UNION SELECT 'ir.model.fields', id FROM ir_model_fields UNION SELECT 'ir.default', id FROM ir_default
  UNION SELECT 'res.users', id FROM res_users UNION SELECT 'uom.uom', id FROM uom_uom
  UNION SELECT 'hr.leave.type', id FROM hr_leave_type
  UNION SELECT 'crm.tracking.campaign', id FROM crm_tracking_campaign
  UNION SELECT 'crm.tracking.medium', id FROM crm_tracking_medium),
checked AS (
  SELECT d.module, d.model, t.id IS NULL AS orphan
  FROM ir_model_data d LEFT JOIN targets t ON t.model = d.model AND t.id = d.res_id
  WHERE d.model IN (SELECT model FROM targets))
SELECT module, count(*) AS checked, count(*) FILTER (orphan) AS orphans,
       list_sort(list(DISTINCT model) FILTER (orphan)) AS models
FROM checked GROUP BY module HAVING bool_or(orphan)
