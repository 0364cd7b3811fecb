WITH g AS (SELECT DISTINCT res_id FROM ir_model_data WHERE module = 'account' AND model = 'res.groups' AND name = 'group_account_invoice' AND res_id IS NOT NULL),
a AS (SELECT DISTINCT res_id FROM ir_model_data WHERE module = 'partner_statement' AND model = 'res.groups' AND name = 'group_activity_statement' AND res_id IS NOT NULL),
o AS (SELECT DISTINCT res_id FROM ir_model_data WHERE module = 'partner_statement' AND model = 'res.groups' AND name = 'group_outstanding_statement' AND res_id IS NOT NULL),
links AS (SELECT gid, hid FROM res_groups_implied_rel
          UNION ALL SELECT g.res_id, a.res_id FROM g, a UNION ALL SELECT g.res_id, o.res_id FROM g, o),
scope AS (SELECT id, name FROM ir_model_fields
          WHERE model IN ('statement.common.wizard', 'activity.statement.wizard', 'outstanding.statement.wizard')),
vals(name, v) AS (VALUES ('aging_type', '"days"'), ('show_aging_buckets', 'true'),
                         ('filter_partners_non_due', 'false'), ('filter_negative_balances', 'false')),
any_in_scope AS (SELECT count(*) > 0 AS yes FROM ir_default WHERE field_id IN (SELECT id FROM scope)),
defaults AS (
  SELECT CAST(d.id AS VARCHAR) AS row_key, CASE WHEN s.id IS NOT NULL THEN vals.v ELSE d.json_value END AS json_value
  FROM ir_default d LEFT JOIN scope s ON d.field_id = s.id LEFT JOIN vals ON s.name = vals.name
  UNION ALL
  SELECT NULL, vals.v FROM scope s JOIN vals ON s.name = vals.name WHERE NOT (SELECT yes FROM any_in_scope))
SELECT 'res_groups_implied_rel' AS table_name, CAST(gid AS VARCHAR) || ',' || CAST(hid AS VARCHAR) AS row_key,
       CAST(NULL AS VARCHAR) AS json_value, count(*) AS rows
FROM links GROUP BY ALL
UNION ALL
SELECT 'ir_default', row_key, json_value, count(*) FROM defaults GROUP BY ALL
