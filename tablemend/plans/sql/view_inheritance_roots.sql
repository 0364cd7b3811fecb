WITH RECURSIVE walk(start, cur, hops, seen) AS (
  SELECT id, inherit_id, 1, [id] FROM ir_ui_view WHERE inherit_id IS NOT NULL
  UNION ALL
  SELECT w.start, p.inherit_id, w.hops + 1, list_append(w.seen, w.cur)
  FROM walk w JOIN ir_ui_view p ON p.id = w.cur
  WHERE p.inherit_id IS NOT NULL AND NOT list_contains(list_append(w.seen, w.cur), p.inherit_id)),
ends AS (
  SELECT w.start, w.cur, w.hops,
         CASE WHEN p.id IS NULL THEN 'dangling'
              WHEN p.inherit_id IS NULL THEN 'ok'
              WHEN list_contains(list_append(w.seen, w.cur), p.inherit_id) THEN 'cycle' END AS status
  FROM walk w LEFT JOIN ir_ui_view p ON p.id = w.cur)
SELECT id, id AS root_id, 0 AS depth, 'ok' AS status FROM ir_ui_view WHERE inherit_id IS NULL
UNION ALL
SELECT start, CASE WHEN status = 'ok' THEN cur END, CASE WHEN status = 'ok' THEN hops END, status
FROM ends WHERE status IS NOT NULL
