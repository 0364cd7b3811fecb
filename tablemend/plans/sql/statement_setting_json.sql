SELECT f.id AS field_id, f.model, f.name, v.json_value
FROM ir_model_fields f
JOIN (VALUES ('aging_type', '"days"'), ('show_aging_buckets', 'true'),
             ('filter_partners_non_due', 'false'), ('filter_negative_balances', 'false')) v(name, json_value)
  ON f.name = v.name
WHERE f.model IN ('statement.common.wizard', 'activity.statement.wizard', 'outstanding.statement.wizard')
