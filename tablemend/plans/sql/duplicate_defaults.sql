SELECT field_id, user_id, company_id, count(*) AS defaults, count(DISTINCT json_value) AS distinct_values,
       list_sort(list(id)) AS ids
FROM ir_default GROUP BY field_id, user_id, company_id HAVING count(*) >= 2
