WITH wanted(name, pos) AS (VALUES ('database_cleanup', 0), ('base_technical_features', 1),
                                  ('account_financial_report', 2)),
missing AS (SELECT name FROM wanted WHERE name NOT IN (SELECT name FROM ir_module_module WHERE name IS NOT NULL)),
cols(column_name) AS (VALUES ('name'), ('state'), ('latest_version'), ('author'), ('summary'),
                             ('auto_install'), ('write_date'))
SELECT 'ir_module_module' AS table_name, m.name AS row_key, c.column_name, 'insert' AS change,
       CAST(NULL AS VARCHAR) AS old_value,
       CASE c.column_name WHEN 'name' THEN m.name WHEN 'state' THEN 'to install' END AS new_value,
       CAST(1 AS BIGINT) AS rows
FROM missing m, cols c
UNION ALL
SELECT 'ir_model_data', CAST(id AS VARCHAR), NULL, 'delete', NULL, NULL, count(*)
FROM ir_model_data WHERE model IN ('crm.tracking.campaign', 'crm.tracking.medium', 'crm.tracking.source')
GROUP BY id
UNION ALL SELECT 'crm_tracking_campaign', NULL, NULL, 'drop', NULL, NULL, count(*) FROM crm_tracking_campaign
UNION ALL SELECT 'crm_tracking_medium', NULL, NULL, 'drop', NULL, NULL, count(*) FROM crm_tracking_medium
