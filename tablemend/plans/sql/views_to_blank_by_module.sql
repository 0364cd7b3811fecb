WITH owned AS (SELECT DISTINCT d.module, d.res_id AS view_id FROM ir_model_data d
               WHERE d.model = 'ir.ui.view' AND d.res_id IN (SELECT id FROM ir_ui_view)),
     q AS (SELECT DISTINCT name AS module, state FROM ir_module_module WHERE state <> 'installed')
SELECT q.module, q.state, count(*) AS views, sum(coalesce(length(v.arch_db), 0)) AS arch_chars
FROM owned o JOIN q ON o.module = q.module JOIN ir_ui_view v ON v.id = o.view_id
GROUP BY q.module, q.state
