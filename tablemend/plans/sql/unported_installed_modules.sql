SELECT m.id, m.name, m.latest_version,
       (SELECT count(*) FROM ir_model_data d WHERE d.module = m.name) AS records,
       (SELECT count(DISTINCT d.res_id) FROM ir_model_data d WHERE d.module = m.name AND d.model = 'ir.ui.view'
          AND d.res_id IN (SELECT id FROM ir_ui_view)) AS views
FROM ir_module_module m
WHERE m.state = 'installed' AND (m.latest_version IS NULL OR NOT starts_with(m.latest_version, '12.0.'))
