SELECT chatter_position, count(*) AS users, CASE WHEN chatter_position IS NOT NULL THEN 'sided' END AS after
FROM res_users GROUP BY chatter_position
