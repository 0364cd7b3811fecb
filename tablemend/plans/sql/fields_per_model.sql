SELECT model, count(*) AS fields, count(*) FILTER (WHERE store) AS stored,
       count(*) FILTER (WHERE state = 'manual') AS custom,
       count(*) FILTER (WHERE ttype IN ('many2one', 'one2many', 'many2many')) AS relational,
       count(*) FILTER (WHERE id IN (SELECT field_id FROM ir_default)) AS with_defaults
FROM ir_model_fields GROUP BY model
