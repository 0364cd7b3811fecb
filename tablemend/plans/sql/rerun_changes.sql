WITH g AS (SELECT DISTINCT res_id FROM ir_model_data WHERE module = 'account' AND model = 'res.groups' AND name = 'group_account_invoice' AND res_id IS NOT NULL),
a AS (SELECT DISTINCT res_id FROM ir_model_data WHERE module = 'partner_statement' AND model = 'res.groups' AND name = 'group_activity_statement' AND res_id IS NOT NULL),
o AS (SELECT DISTINCT res_id FROM ir_model_data WHERE module = 'partner_statement' AND model = 'res.groups' AND name = 'group_outstanding_statement' AND res_id IS NOT NULL),
links AS (SELECT g.res_id AS gid, a.res_id AS hid FROM g, a UNION ALL SELECT g.res_id, o.res_id FROM g, o)
SELECT 'res_groups_implied_rel' AS table_name, CAST(gid AS VARCHAR) || ',' || CAST(hid AS VARCHAR) AS row_key,
       c.column_name, 'insert' AS change, CAST(NULL AS VARCHAR) AS old_value,
       CAST(CASE c.column_name WHEN 'gid' THEN gid ELSE hid END AS VARCHAR) AS new_value, count(*) AS rows
FROM links, (VALUES ('gid'), ('hid')) c(column_name) GROUP BY ALL
