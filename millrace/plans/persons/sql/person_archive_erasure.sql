-- uses: avro_datums
WITH sent AS (
    SELECT *, row_number() OVER (ORDER BY msg_time, msg_partition, msg_offset) AS place
    FROM avro_datums
    WHERE source = 'person'
)
SELECT msg_partition, msg_offset, timezone('UTC', msg_time) AS msg_time,
       fields[1]::INTEGER AS id, fields[2] AS firstname
FROM sent AS record
WHERE fields IS NOT NULL AND NOT EXISTS (
    FROM sent AS deletion
    WHERE deletion.msg_value IS NULL AND deletion.msg_key::VARCHAR = record.fields[1] AND deletion.place > record.place
)
