WITH targets AS (
  SELECT 'ir.ui.view' AS model, id FROM ir_ui_view
  UNION ALL SELECT 'res.users', id FROM res_users
  UNION ALL SELECT 'ir.model.fields', id FROM ir_model_fields
  UNION ALL SELECT 'crm.tracking.campaign', id FROM crm_tracking_campaign
  UNION ALL SELECT 'crm.tracking.medium', id FROM crm_tracking_medium
  UNION ALL SELECT 'uom.uom', id FROM uom_uom
  UNION ALL SELECT 'hr.leave.type', id FROM hr_leave_type)
SELECT d.* FROM ir_model_data d
WHERE d.model IS NULL
   OR d.model NOT IN (SELECT DISTINCT model FROM targets)
   OR EXISTS (SELECT 1 FROM targets t WHERE t.model = d.model AND t.id = d.res_id)
