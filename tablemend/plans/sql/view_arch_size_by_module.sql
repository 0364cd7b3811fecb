WITH owned AS (SELECT DISTINCT module, res_id AS view_id FROM ir_model_data
               WHERE model = 'ir.ui.view' AND module IS NOT NULL)
SELECT o.module, count(*) AS views, sum(coalesce(length(v.arch_db), 0)) AS total_chars,
       max(coalesce(length(v.arch_db), 0)) AS max_chars,
       sum(coalesce(length(v.arch_db), 0)) / count(*) AS avg_chars
FROM owned o JOIN ir_ui_view v ON v.id = o.view_id GROUP BY o.module
