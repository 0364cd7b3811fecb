SELECT gid, hid, count(*) AS copies FROM res_groups_implied_rel GROUP BY gid, hid HAVING count(*) >= 2
