SELECT v.id, v.name, v.arch_db FROM ir_ui_view v
WHERE v.arch_db <> '<data/>'
  AND EXISTS (SELECT 1 FROM ir_model_data d JOIN ir_module_module m ON m.name = d.module
              WHERE d.model = 'ir.ui.view' AND d.res_id = v.id AND m.state <> 'installed')
  AND NOT EXISTS (SELECT 1 FROM ir_model_data d JOIN ir_module_module m ON m.name = d.module
                  WHERE d.model = 'ir.ui.view' AND d.res_id = v.id AND d.noupdate IS NOT TRUE)
