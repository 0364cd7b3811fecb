SELECT id, module, model, name, res_id, noupdate, date_init, date_update, count(*) AS copies
FROM ir_model_data
GROUP BY ALL
HAVING count(*) > 1
