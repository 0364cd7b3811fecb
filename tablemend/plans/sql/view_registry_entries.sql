SELECT id, module, name, res_id FROM ir_model_data WHERE model = 'ir.ui.view'
