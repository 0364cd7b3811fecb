WITH g AS (SELECT DISTINCT res_id FROM ir_model_data WHERE module = 'account' AND model = 'res.groups' AND name = 'group_account_invoice' AND res_id IS NOT NULL),
     a AS (SELECT DISTINCT res_id FROM ir_model_data WHERE module = 'partner_statement' AND model = 'res.groups' AND name = 'group_activity_statement' AND res_id IS NOT NULL),
     o AS (SELECT DISTINCT res_id FROM ir_model_data WHERE module = 'partner_statement' AND model = 'res.groups' AND name = 'group_outstanding_statement' AND res_id IS NOT NULL)
SELECT gid, hid FROM res_groups_implied_rel
UNION ALL SELECT g.res_id, a.res_id FROM g, a
UNION ALL SELECT g.res_id, o.res_id FROM g, o
