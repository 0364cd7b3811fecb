SELECT id, login, active, share, company_id,
       CASE WHEN chatter_position <> 'sided' THEN 'sided' ELSE chatter_position END AS chatter_position,
       create_date, write_date
FROM res_users
