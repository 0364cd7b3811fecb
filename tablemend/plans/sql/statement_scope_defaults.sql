SELECT d.id, d.field_id, f.model, f.name, d.json_value
FROM ir_default d JOIN ir_model_fields f ON d.field_id = f.id
WHERE f.model IN ('statement.common.wizard', 'activity.statement.wizard', 'outstanding.statement.wizard')
