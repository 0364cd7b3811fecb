SELECT d.res_id AS view_id, list_sort(list(DISTINCT d.module)) AS owners, list_sort(list(DISTINCT m.state)) AS states
FROM ir_model_data d JOIN ir_module_module m ON d.module = m.name
WHERE d.model = 'ir.ui.view' AND m.state <> 'installed' AND d.res_id IN (SELECT id FROM ir_ui_view)
GROUP BY d.res_id
