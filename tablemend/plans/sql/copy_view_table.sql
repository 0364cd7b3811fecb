SELECT * FROM ir_ui_view
