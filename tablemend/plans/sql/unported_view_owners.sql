SELECT DISTINCT v.id AS view_id, d.module, m.state
FROM ir_ui_view v JOIN ir_model_data d ON v.id = d.res_id JOIN ir_module_module m ON d.module = m.name
WHERE d.model = 'ir.ui.view' AND m.state <> 'installed'
