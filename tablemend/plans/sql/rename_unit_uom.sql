SELECT id, CASE WHEN id = 1 THEN 'PCE' ELSE name END AS name, category_id, uom_type, factor, rounding, active
FROM uom_uom
