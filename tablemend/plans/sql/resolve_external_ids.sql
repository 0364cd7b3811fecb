SELECT module, model, name,
       CASE WHEN count(DISTINCT res_id) = 1 THEN max(res_id) END AS res_id,
       count(DISTINCT res_id) AS targets, count(*) AS entries,
       CASE WHEN count(DISTINCT res_id) = 1 THEN 'ok' WHEN count(DISTINCT res_id) = 0 THEN 'missing' ELSE 'conflict' END AS status
FROM ir_model_data WHERE module IS NOT NULL AND name IS NOT NULL
GROUP BY module, model, name
