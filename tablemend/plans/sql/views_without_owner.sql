SELECT id, name, model, type FROM ir_ui_view
WHERE id NOT IN (SELECT res_id FROM ir_model_data WHERE model = 'ir.ui.view' AND res_id IS NOT NULL)
