SELECT * FROM ir_model_data
WHERE NOT coalesce(model IN ('crm.tracking.campaign', 'crm.tracking.medium', 'crm.tracking.source'), false)
