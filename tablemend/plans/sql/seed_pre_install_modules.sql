WITH wanted(name, pos) AS (VALUES ('database_cleanup', 0), ('base_technical_features', 1),
                                  ('account_financial_report', 2)),
     missing AS (SELECT name, pos FROM wanted WHERE name NOT IN (SELECT name FROM ir_module_module WHERE name IS NOT NULL))
SELECT * FROM ir_module_module
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM ir_module_module) + row_number() OVER (ORDER BY pos),
       name, 'to install', NULL, NULL, NULL, NULL, NULL
FROM missing
