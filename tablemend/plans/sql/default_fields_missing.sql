SELECT id, field_id, user_id, company_id, json_value FROM ir_default
WHERE field_id NOT IN (SELECT id FROM ir_model_fields)
