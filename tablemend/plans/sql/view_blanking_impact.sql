WITH RECURSIVE q AS (SELECT DISTINCT name AS module FROM ir_module_module WHERE state <> 'installed'),
causes AS (SELECT DISTINCT d.module, d.res_id AS view_id FROM ir_model_data d
           WHERE d.model = 'ir.ui.view' AND d.module IN (SELECT module FROM q)
             AND d.res_id IN (SELECT id FROM ir_ui_view)),
blanked AS (SELECT DISTINCT view_id AS id FROM causes),
views AS (SELECT id, inherit_id, id IN (SELECT id FROM blanked) AS blanked FROM ir_ui_view),
walk(start, cur, hops, seen) AS (
  SELECT v.id, v.inherit_id, 1, [v.id] FROM views v WHERE v.inherit_id IS NOT NULL AND NOT v.blanked
  UNION ALL
  SELECT w.start, p.inherit_id, w.hops + 1, list_append(w.seen, w.cur)
  FROM walk w JOIN views p ON p.id = w.cur
  WHERE NOT p.blanked AND p.inherit_id IS NOT NULL AND NOT list_contains(list_append(w.seen, w.cur), p.inherit_id)),
hits AS (SELECT w.start, w.cur AS view_id FROM walk w JOIN views p ON p.id = w.cur WHERE p.blanked)
SELECT c.module, count(DISTINCT c.view_id) AS blanked_views,
       (SELECT count(DISTINCT h.start) FROM hits h JOIN causes c2 ON h.view_id = c2.view_id WHERE c2.module = c.module) AS broken_views
FROM causes c GROUP BY c.module
