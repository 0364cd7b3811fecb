SELECT model, type, count(*) AS views, count(inherit_id) AS inheriting,
       count(*) FILTER (WHERE active) AS active_views, max(priority) AS max_priority
FROM ir_ui_view GROUP BY model, type
