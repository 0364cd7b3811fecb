SELECT request_unit, count(*) AS leave_types, count(*) FILTER (WHERE active) AS active_types
FROM hr_leave_type GROUP BY request_unit
