WITH b1 AS (SELECT DISTINCT d.res_id AS id FROM ir_model_data d JOIN ir_module_module m ON d.module = m.name
            WHERE d.model = 'ir.ui.view' AND m.state <> 'installed' AND d.res_id IN (SELECT id FROM ir_ui_view)),
     b2 AS (SELECT DISTINCT d.res_id AS id FROM ir_model_data d JOIN ir_module_module m ON d.module = m.name
            WHERE d.model = 'ir.ui.view'
              AND (CASE WHEN m.state IN ('to install', 'to upgrade') THEN 'installed' ELSE m.state END) <> 'installed')
SELECT b1.id AS view_id,
       coalesce((SELECT list_sort(list(DISTINCT d.module)) FROM ir_model_data d JOIN ir_module_module m ON d.module = m.name
                 WHERE d.model = 'ir.ui.view' AND d.res_id = b1.id AND m.state IN ('to install', 'to upgrade')), []) AS pending_owners
FROM b1 WHERE b1.id NOT IN (SELECT id FROM b2 WHERE id IS NOT NULL)
