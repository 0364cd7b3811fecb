SELECT v.id, v.name, v.model, v.type, v.inherit_id, v.priority, v.active,
       CASE WHEN v.id IN (SELECT d.res_id FROM ir_model_data d
                          JOIN ir_module_module m ON d.module = m.name
                          WHERE d.model = 'ir.ui.view' AND m.state <> 'installed')
            THEN '<data/>' ELSE v.arch_db END AS arch_db,
       v.write_date
FROM ir_ui_view v
