WITH wanted(name) AS (VALUES ('database_cleanup'), ('base_technical_features'), ('account_financial_report'))
SELECT w.name, EXISTS (SELECT 1 FROM ir_module_module m WHERE m.name = w.name) AS present,
       (SELECT min(state) FROM ir_module_module m WHERE m.name = w.name) AS state,
       NOT EXISTS (SELECT 1 FROM ir_module_module m WHERE m.name = w.name) AS seeded
FROM wanted w
