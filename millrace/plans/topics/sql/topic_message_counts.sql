SELECT topic, msg_partition, count(*) AS messages, count(*) - count(msg_value) AS null_payloads,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS payload_bytes,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset
FROM (FROM invoice_messages UNION ALL FROM flow_messages UNION ALL FROM person_messages UNION ALL FROM text_messages)
GROUP BY ALL
