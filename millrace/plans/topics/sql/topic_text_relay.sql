-- uses: message_texts
SELECT 'relayed_text' AS topic, hex(msg_key) AS key_hex, value_text FROM message_texts
