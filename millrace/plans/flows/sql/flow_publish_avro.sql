-- uses: avro_encodings
SELECT topic, hex(key_text) AS key_hex, value_hex FROM avro_encodings WHERE topic = 'netflow'
