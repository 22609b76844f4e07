SELECT topic, msg_partition, hex(msg_key) AS key_hex, msg_offset, hex(msg_value) AS value_hex
FROM text_messages
WHERE msg_key IS NOT NULL
QUALIFY msg_offset = max(msg_offset) OVER (PARTITION BY topic, msg_partition, msg_key) AND msg_value IS NOT NULL
