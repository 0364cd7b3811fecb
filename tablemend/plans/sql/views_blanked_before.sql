SELECT * FROM ir_ui_view
WHERE id IN (SELECT d.res_id FROM ir_model_data d JOIN ir_module_module m ON d.module = m.name
             WHERE d.model = 'ir.ui.view' AND m.state <> 'installed')
