SELECT id, field_id, user_id, json_value FROM ir_default
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM res_users)
