SELECT module, model, count(*) AS records FROM ir_model_data GROUP BY module, model
