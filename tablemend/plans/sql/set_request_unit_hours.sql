SELECT id, name, 'hour' AS request_unit, allocation_type, active FROM hr_leave_type
