SELECT category_id, lower(regexp_replace(CASE WHEN id = 1 THEN 'PCE' ELSE name END, '^\s+|\s+$', '', 'g')) AS name,
       list_sort(list(id)) AS ids
FROM uom_uom WHERE (CASE WHEN id = 1 THEN 'PCE' ELSE name END) IS NOT NULL
GROUP BY 1, 2 HAVING count(*) >= 2
