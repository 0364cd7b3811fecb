SELECT name, 'to install' AS state, position
FROM (VALUES ('database_cleanup', 0), ('base_technical_features', 1), ('account_financial_report', 2)) w(name, position)
WHERE name NOT IN (SELECT name FROM ir_module_module WHERE name IS NOT NULL)
