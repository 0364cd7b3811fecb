SELECT k.module, k.model, k.name, k.role,
       (SELECT max(res_id) FROM ir_model_data d WHERE d.module = k.module AND d.model = k.model AND d.name = k.name) AS res_id
FROM (VALUES ('gid', 'account', 'res.groups', 'group_account_invoice'),
             ('hid0', 'partner_statement', 'res.groups', 'group_activity_statement'),
             ('hid1', 'partner_statement', 'res.groups', 'group_outstanding_statement')) k(role, module, model, name)
