-- uses: avro_encodings
SELECT * FROM avro_encodings WHERE topic = 'invoice_lines'
