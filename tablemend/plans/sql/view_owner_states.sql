SELECT DISTINCT d.res_id AS view_id, d.module, m.state,
       CASE WHEN m.state IS NULL THEN NULL ELSE m.state = 'installed' END AS installed
FROM ir_model_data d JOIN ir_module_module m ON d.module = m.name
WHERE d.model = 'ir.ui.view' AND d.res_id IN (SELECT id FROM ir_ui_view)
