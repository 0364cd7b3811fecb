SELECT DISTINCT * FROM ir_model_data
