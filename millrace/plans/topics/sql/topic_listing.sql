-- uses: message_texts
SELECT topic, msg_partition, msg_offset, key_text, value_text,
       format('{}:{}:{}: key={} value={}', topic, msg_partition, msg_offset,
              coalesce(key_text, 'null'), coalesce(value_text, 'null')) AS line
FROM message_texts
