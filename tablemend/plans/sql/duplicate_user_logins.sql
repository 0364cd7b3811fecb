SELECT lower(regexp_replace(login, '^\s+|\s+$', '', 'g')) AS login_key, count(*) AS users,
       list_sort(list(id)) AS ids, list_sort(list(DISTINCT login)) AS logins
FROM res_users GROUP BY 1 HAVING count(*) >= 2
