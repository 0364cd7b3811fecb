WITH keyed AS (
  SELECT id, active, lower(regexp_replace(login, '^\s+|\s+$', '', 'g')) AS login_key FROM res_users),
merged AS (
  SELECT k.id AS old_id, g.kept_id FROM keyed k JOIN (
    SELECT login_key, coalesce(min(id) FILTER (active), min(id)) AS kept_id FROM keyed GROUP BY login_key) g
  USING (login_key) WHERE k.id <> g.kept_id),
moving AS (SELECT d.*, m.kept_id FROM ir_default d JOIN merged m ON d.user_id = m.old_id)
SELECT 'res_users' AS table_name, old_id AS id, 'delete' AS change, kept_id AS user_id, 1 AS copies FROM merged
UNION ALL
SELECT 'ir_default', id,
       CASE WHEN EXISTS (SELECT 1 FROM ir_default o WHERE o.user_id = m.kept_id AND o.field_id = m.field_id
                         AND o.company_id IS NOT DISTINCT FROM m.company_id)
              OR EXISTS (SELECT 1 FROM moving o WHERE o.kept_id = m.kept_id AND o.field_id = m.field_id
                         AND o.company_id IS NOT DISTINCT FROM m.company_id AND o.id < m.id)
            THEN 'delete' ELSE 'move' END, kept_id, 1
FROM moving m
UNION ALL
SELECT 'ir_model_data', d.id, 'move', m.kept_id, count(*)
FROM ir_model_data d JOIN merged m ON d.res_id = m.old_id WHERE d.model = 'res.users' GROUP BY d.id, m.kept_id
