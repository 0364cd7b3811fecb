SELECT 'ir_module_module' AS table_name, count(*) AS rows, count(DISTINCT id) AS distinct_keys, count(*) - count(id) AS null_keys, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ir_module_module)) AS repeated_rows FROM ir_module_module
UNION ALL SELECT 'ir_model_data', count(*), count(DISTINCT id), count(*) - count(id), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ir_model_data)) FROM ir_model_data
UNION ALL SELECT 'ir_ui_view', count(*), count(DISTINCT id), count(*) - count(id), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ir_ui_view)) FROM ir_ui_view
UNION ALL SELECT 'ir_model_fields', count(*), count(DISTINCT id), count(*) - count(id), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ir_model_fields)) FROM ir_model_fields
UNION ALL SELECT 'ir_default', count(*), count(DISTINCT id), count(*) - count(id), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ir_default)) FROM ir_default
UNION ALL SELECT 'res_groups_implied_rel', count(*), count(DISTINCT gid), count(*) - count(gid), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM res_groups_implied_rel)) FROM res_groups_implied_rel
UNION ALL SELECT 'res_users', count(*), count(DISTINCT id), count(*) - count(id), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM res_users)) FROM res_users
UNION ALL SELECT 'uom_uom', count(*), count(DISTINCT id), count(*) - count(id), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM uom_uom)) FROM uom_uom
UNION ALL SELECT 'hr_leave_type', count(*), count(DISTINCT id), count(*) - count(id), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM hr_leave_type)) FROM hr_leave_type
UNION ALL SELECT 'crm_tracking_campaign', count(*), count(DISTINCT id), count(*) - count(id), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM crm_tracking_campaign)) FROM crm_tracking_campaign
UNION ALL SELECT 'crm_tracking_medium', count(*), count(DISTINCT id), count(*) - count(id), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM crm_tracking_medium)) FROM crm_tracking_medium
