SELECT id, module, model, name, res_id FROM ir_model_data
WHERE model IN ('crm.tracking.campaign', 'crm.tracking.medium', 'crm.tracking.source')
