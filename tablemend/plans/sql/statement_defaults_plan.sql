WITH scope AS (
  SELECT f.id AS field_id, f.model, f.name, (SELECT count(*) FROM ir_default d WHERE d.field_id = f.id) AS defaults
  FROM ir_model_fields f
  WHERE f.model IN ('statement.common.wizard', 'activity.statement.wizard', 'outstanding.statement.wizard')),
vals(name, v) AS (VALUES ('aging_type', '"days"'), ('show_aging_buckets', 'true'),
                         ('filter_partners_non_due', 'false'), ('filter_negative_balances', 'false'))
SELECT s.field_id, s.model, s.name, s.defaults,
       CASE WHEN NOT EXISTS (SELECT 1 FROM scope WHERE defaults > 0) THEN 'seed'
            WHEN s.defaults > 0 AND vals.v IS NOT NULL THEN 'update'
            WHEN s.defaults > 0 THEN 'fail' ELSE 'none' END AS action,
       vals.v AS new_value
FROM scope s LEFT JOIN vals ON s.name = vals.name
WHERE vals.v IS NOT NULL OR s.defaults > 0
