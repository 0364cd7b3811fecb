SELECT category_id, count(*) FILTER (WHERE uom_type = 'reference' AND active) AS reference_units,
       count(*) FILTER (WHERE uom_type = 'reference' AND active) = 1 AS ok
FROM uom_uom WHERE category_id IS NOT NULL GROUP BY category_id
