SELECT 'simple' AS topic, NULL::VARCHAR AS key_hex, hex(line_text) AS value_hex FROM text_lines
