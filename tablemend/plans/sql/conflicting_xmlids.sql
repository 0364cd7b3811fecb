SELECT module, name, count(DISTINCT (model, res_id)) AS targets, list_sort(list(DISTINCT id)) AS ids
FROM ir_model_data
WHERE module IS NOT NULL AND name IS NOT NULL
GROUP BY module, name
HAVING count(DISTINCT (model, res_id)) > 1
