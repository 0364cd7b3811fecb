SELECT model, count(DISTINCT res_id) AS distinct_targets, count(*) AS records
FROM ir_model_data GROUP BY model
