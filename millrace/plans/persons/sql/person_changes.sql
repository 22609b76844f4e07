-- uses: avro_datums
WITH changes AS (
    SELECT *, TRY_CAST(msg_key::VARCHAR AS INTEGER) AS keyed_id, msg_value IS NULL AS deleted,
           if(deleted AND keyed_id::VARCHAR = msg_key::VARCHAR, keyed_id, TRY_CAST(fields[1] AS INTEGER)) AS id
    FROM avro_datums
    WHERE source = 'person'
)
SELECT id, fields[2] AS firstname, deleted, timezone('UTC', msg_time) AS changed_at,
       row_number() OVER (ORDER BY msg_time, msg_partition, msg_offset) AS change_no
FROM changes
WHERE id IS NOT NULL
