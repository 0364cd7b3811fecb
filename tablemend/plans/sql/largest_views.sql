SELECT * FROM (
  SELECT row_number() OVER (ORDER BY length(arch_db) DESC, id) AS rank, id, name, type, length(arch_db) AS arch_chars
  FROM ir_ui_view WHERE arch_db IS NOT NULL)
WHERE rank <= 100
