SELECT id, module, model, name, res_id, noupdate, date_init, date_update
FROM (SELECT *, row_number() OVER (PARTITION BY module, name
                                   ORDER BY date_update DESC NULLS LAST, id DESC) AS rn
      FROM ir_model_data WHERE module IS NOT NULL AND name IS NOT NULL)
WHERE rn = 1
