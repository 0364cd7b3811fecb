WITH reg AS (SELECT * FROM ir_model_data WHERE module IS NOT NULL AND name IS NOT NULL),
     batch AS (SELECT * FROM reg WHERE date_update >= TIMESTAMPTZ '2019-01-01 00:00:00+00'),
     base AS (SELECT * FROM reg WHERE date_update IS NULL OR date_update < TIMESTAMPTZ '2019-01-01 00:00:00+00'),
     newest AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY module, name ORDER BY date_update DESC, id DESC) rn FROM batch) WHERE rn = 1),
     kept AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY module, name ORDER BY date_update DESC NULLS LAST, id DESC) rn FROM base) WHERE rn = 1)
SELECT * FROM newest
UNION ALL
SELECT * FROM kept k WHERE NOT EXISTS (SELECT 1 FROM newest n WHERE n.module = k.module AND n.name = k.name)
