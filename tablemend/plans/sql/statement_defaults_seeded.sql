WITH vals(name, v) AS (VALUES ('aging_type', '"days"'), ('show_aging_buckets', 'true'),
                              ('filter_partners_non_due', 'false'), ('filter_negative_balances', 'false'))
SELECT * FROM ir_default
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM ir_default) + row_number() OVER (ORDER BY f.id), f.id, NULL, NULL, vals.v
FROM ir_model_fields f JOIN vals ON f.name = vals.name
WHERE f.model IN ('statement.common.wizard', 'activity.statement.wizard', 'outstanding.statement.wizard')
