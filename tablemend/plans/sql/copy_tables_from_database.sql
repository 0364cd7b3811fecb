SELECT * FROM ir_model_data
