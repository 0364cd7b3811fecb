SELECT id, name,
       CASE WHEN state IN ('to install', 'to upgrade') THEN 'installed' ELSE state END AS state,
       latest_version, author, summary, auto_install, write_date
FROM ir_module_module
