SELECT module, count(*) AS records, count(*) / (SELECT count(*) FROM ir_model_data) AS share
FROM ir_model_data WHERE module IS NOT NULL
GROUP BY module
HAVING count(*) / (SELECT count(*) FROM ir_model_data) >= 0.01
