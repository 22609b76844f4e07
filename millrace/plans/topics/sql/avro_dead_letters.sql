-- uses: avro_datums
SELECT source, msg_partition, msg_offset,
       CASE WHEN msg_value IS NULL THEN 'null_payload' WHEN fields IS NULL THEN 'corrupt' ELSE 'trailing_bytes' END
           AS reason,
       extra_bytes, hex(msg_value) AS payload_hex
FROM avro_datums
WHERE extra_bytes IS DISTINCT FROM 0
