SELECT DISTINCT id, module, name, res_id
FROM ir_model_data
WHERE model = 'ir.ui.view'
  AND (res_id IS NULL OR res_id NOT IN (SELECT id FROM ir_ui_view))
