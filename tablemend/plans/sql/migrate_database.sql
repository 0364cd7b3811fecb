WITH seeded AS (
  SELECT (SELECT coalesce(max(id), 0) FROM ir_module_module) + row_number() OVER (ORDER BY pos) AS id, name
  FROM (VALUES ('database_cleanup', 0), ('base_technical_features', 1), ('account_financial_report', 2)) w(name, pos)
  WHERE name NOT IN (SELECT name FROM ir_module_module WHERE name IS NOT NULL)),
modules1 AS (SELECT id, name, state FROM ir_module_module UNION ALL SELECT id, name, 'to install' FROM seeded),
registry1 AS (SELECT * FROM ir_model_data
              WHERE NOT coalesce(model IN ('crm.tracking.campaign', 'crm.tracking.medium', 'crm.tracking.source'), false)),
blanked AS (SELECT DISTINCT d.res_id AS id FROM registry1 d JOIN modules1 m ON d.module = m.name
                 WHERE d.model = 'ir.ui.view' AND m.state <> 'installed' AND d.res_id IS NOT NULL),
g AS (SELECT DISTINCT res_id FROM registry1 WHERE module = 'account' AND model = 'res.groups' AND name = 'group_account_invoice' AND res_id IS NOT NULL),
a AS (SELECT DISTINCT res_id FROM registry1 WHERE module = 'partner_statement' AND model = 'res.groups' AND name = 'group_activity_statement' AND res_id IS NOT NULL),
o AS (SELECT DISTINCT res_id FROM registry1 WHERE module = 'partner_statement' AND model = 'res.groups' AND name = 'group_outstanding_statement' AND res_id IS NOT NULL),
links AS (SELECT g.res_id AS gid, a.res_id AS hid FROM g, a UNION ALL SELECT g.res_id, o.res_id FROM g, o),
scope AS (SELECT id, name FROM ir_model_fields
          WHERE model IN ('statement.common.wizard', 'activity.statement.wizard', 'outstanding.statement.wizard')),
vals(name, v) AS (VALUES ('aging_type', '"days"'), ('show_aging_buckets', 'true'),
                         ('filter_partners_non_due', 'false'), ('filter_negative_balances', 'false')),
any_in_scope AS (SELECT count(*) > 0 AS yes FROM ir_default WHERE field_id IN (SELECT id FROM scope)),
seeds AS (SELECT s.id AS field_id, vals.v FROM scope s JOIN vals ON s.name = vals.name
          WHERE NOT (SELECT yes FROM any_in_scope)),
seed_cols(column_name) AS (VALUES ('field_id'), ('user_id'), ('company_id'), ('json_value'))
SELECT 'ir_ui_view' AS table_name, CAST(v.id AS VARCHAR) AS row_key, 'arch_db' AS column_name,
       'update' AS change, v.arch_db AS old_value, '<data/>' AS new_value, CAST(1 AS BIGINT) AS rows
FROM ir_ui_view v WHERE v.id IN (SELECT id FROM blanked) AND v.arch_db IS DISTINCT FROM '<data/>'
UNION ALL
SELECT 'ir_module_module', CAST(id AS VARCHAR), 'state', 'update', state, 'installed', 1
FROM ir_module_module WHERE state IN ('to install', 'to upgrade')
UNION ALL
SELECT 'res_groups_implied_rel', CAST(gid AS VARCHAR) || ',' || CAST(hid AS VARCHAR), c.column_name, 'insert',
       NULL, CAST(CASE c.column_name WHEN 'gid' THEN gid ELSE hid END AS VARCHAR), count(*)
FROM links, (VALUES ('gid'), ('hid')) c(column_name) GROUP BY ALL
UNION ALL
SELECT 'ir_default', CAST(d.id AS VARCHAR), 'json_value', 'update', d.json_value, vals.v, 1
FROM ir_default d JOIN scope s ON d.field_id = s.id JOIN vals ON s.name = vals.name
WHERE d.json_value IS DISTINCT FROM vals.v
UNION ALL
SELECT 'ir_default', CAST(s.field_id AS VARCHAR), c.column_name, 'insert', NULL,
       CASE c.column_name WHEN 'field_id' THEN CAST(s.field_id AS VARCHAR) WHEN 'json_value' THEN s.v END, 1
FROM seeds s, seed_cols c
UNION ALL
SELECT 'res_users', CAST(id AS VARCHAR), 'chatter_position', 'update', chatter_position, 'sided', 1
FROM res_users WHERE chatter_position <> 'sided'
UNION ALL
SELECT 'uom_uom', CAST(id AS VARCHAR), 'name', 'update', name, 'PCE', 1
FROM uom_uom WHERE id = 1 AND name IS DISTINCT FROM 'PCE'
UNION ALL
SELECT 'hr_leave_type', CAST(id AS VARCHAR), 'request_unit', 'update', request_unit, 'hour', 1
FROM hr_leave_type WHERE request_unit IS DISTINCT FROM 'hour'
UNION ALL
SELECT 'ir_module_module', s.name, c.column_name, 'insert', NULL,
       CASE c.column_name WHEN 'name' THEN s.name WHEN 'state' THEN 'installed' END, 1
FROM seeded s, (VALUES ('name'), ('state'), ('latest_version'), ('author'), ('summary'), ('auto_install'),
                       ('write_date')) c(column_name)
UNION ALL
SELECT 'ir_model_data', CAST(id AS VARCHAR), NULL, 'delete', NULL, NULL, count(*)
FROM ir_model_data WHERE model IN ('crm.tracking.campaign', 'crm.tracking.medium', 'crm.tracking.source')
GROUP BY id
UNION ALL SELECT 'crm_tracking_campaign', NULL, NULL, 'drop', NULL, NULL, count(*) FROM crm_tracking_campaign
UNION ALL SELECT 'crm_tracking_medium', NULL, NULL, 'drop', NULL, NULL, count(*) FROM crm_tracking_medium
