WITH scope AS (SELECT id, name FROM ir_model_fields
               WHERE model IN ('statement.common.wizard', 'activity.statement.wizard', 'outstanding.statement.wizard')),
     vals(name, v) AS (VALUES ('aging_type', '"days"'), ('show_aging_buckets', 'true'),
                              ('filter_partners_non_due', 'false'), ('filter_negative_balances', 'false')),
     any_in_scope AS (SELECT count(*) > 0 AS yes FROM ir_default WHERE field_id IN (SELECT id FROM scope))
SELECT d.id, d.field_id, d.user_id, d.company_id,
       CASE WHEN s.id IS NOT NULL THEN vals.v ELSE d.json_value END AS json_value
FROM ir_default d LEFT JOIN scope s ON d.field_id = s.id LEFT JOIN vals ON s.name = vals.name
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM ir_default) + row_number() OVER (ORDER BY s.id),
       s.id, NULL, NULL, vals.v
FROM scope s JOIN vals ON s.name = vals.name
WHERE NOT (SELECT yes FROM any_in_scope)
