WITH seeded AS (
  SELECT name FROM (VALUES ('database_cleanup'), ('base_technical_features'), ('account_financial_report')) w(name)
  WHERE name NOT IN (SELECT name FROM ir_module_module WHERE name IS NOT NULL)),
modules1 AS (SELECT name, state FROM ir_module_module UNION ALL SELECT name, 'to install' FROM seeded),
registry1 AS (SELECT * FROM ir_model_data
              WHERE NOT coalesce(model IN ('crm.tracking.campaign', 'crm.tracking.medium', 'crm.tracking.source'), false)),
blanked AS (SELECT DISTINCT d.res_id AS id FROM registry1 d JOIN modules1 m ON d.module = m.name
            WHERE d.model = 'ir.ui.view' AND m.state <> 'installed'),
scope AS (SELECT id, name FROM ir_model_fields
          WHERE model IN ('statement.common.wizard', 'activity.statement.wizard', 'outstanding.statement.wizard')),
vals(name, v) AS (VALUES ('aging_type', '"days"'), ('show_aging_buckets', 'true'),
                         ('filter_partners_non_due', 'false'), ('filter_negative_balances', 'false')),
any_in_scope AS (SELECT count(*) > 0 AS yes FROM ir_default WHERE field_id IN (SELECT id FROM scope))
SELECT * FROM (VALUES
  (1, 'seed_modules', 'ir_module_module', (SELECT count(*) FROM seeded)),
  (2, 'delete_tracking_records', 'ir_model_data', (SELECT count(*) FROM ir_model_data WHERE model IN ('crm.tracking.campaign', 'crm.tracking.medium', 'crm.tracking.source'))),
  (3, 'drop_tracking_tables', NULL, (SELECT count(*) FROM information_schema.tables WHERE table_name IN ('crm_tracking_campaign', 'crm_tracking_medium', 'crm_tracking_source'))),
  (4, 'blank_views', 'ir_ui_view', (SELECT count(*) FROM ir_ui_view WHERE id IN (SELECT id FROM blanked) AND arch_db IS DISTINCT FROM '<data/>')),
  (5, 'install_pending', 'ir_module_module', (SELECT count(*) FROM modules1 WHERE state IN ('to install', 'to upgrade'))),
  (6, 'link_groups', 'res_groups_implied_rel', 2),
  (7, 'statement_defaults', 'ir_default',
     (SELECT CASE WHEN (SELECT yes FROM any_in_scope)
                  THEN (SELECT count(*) FROM ir_default d JOIN scope s ON d.field_id = s.id JOIN vals ON s.name = vals.name WHERE d.json_value IS DISTINCT FROM vals.v)
                  ELSE (SELECT count(*) FROM scope s JOIN vals ON s.name = vals.name) END)),
  (8, 'chatter', 'res_users', (SELECT count(*) FROM res_users WHERE chatter_position <> 'sided')),
  (9, 'rename_unit', 'uom_uom', (SELECT count(*) FROM uom_uom WHERE id = 1 AND name IS DISTINCT FROM 'PCE')),
  (10, 'leave_unit', 'hr_leave_type', (SELECT count(*) FROM hr_leave_type WHERE request_unit IS DISTINCT FROM 'hour'))
) t(step_no, step, table_name, rows)
