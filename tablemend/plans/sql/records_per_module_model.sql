SELECT module, model, count(*) AS records, count(DISTINCT id) AS distinct_ids,
       count(*) FILTER (WHERE noupdate) AS noupdate_records
FROM ir_model_data GROUP BY module, model
