WITH RECURSIVE blanked AS (
  SELECT DISTINCT d.res_id AS id FROM ir_model_data d JOIN ir_module_module m ON d.module = m.name
  WHERE d.model = 'ir.ui.view' AND m.state <> 'installed' AND d.res_id IS NOT NULL),
views AS (SELECT id, inherit_id, id IN (SELECT id FROM blanked) AS blanked FROM ir_ui_view),
walk(start, cur, hops, seen, hit) AS (
  SELECT v.id, v.inherit_id, 1, [v.id], false FROM views v WHERE v.inherit_id IS NOT NULL AND NOT v.blanked
  UNION ALL
  SELECT w.start, p.inherit_id, w.hops + 1, list_append(w.seen, w.cur), false
  FROM walk w JOIN views p ON p.id = w.cur
  WHERE NOT w.hit AND NOT p.blanked AND p.inherit_id IS NOT NULL AND NOT list_contains(list_append(w.seen, w.cur), p.inherit_id))
SELECT w.start AS id, w.cur AS ancestor_id, w.hops
FROM walk w JOIN views p ON p.id = w.cur WHERE p.blanked
