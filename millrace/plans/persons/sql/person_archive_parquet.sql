-- uses: avro_datums
SELECT msg_value IS NOT NULL AS has_value, fields[1]::INTEGER AS id, fields[2] AS firstname
FROM avro_datums
WHERE source = 'person'
