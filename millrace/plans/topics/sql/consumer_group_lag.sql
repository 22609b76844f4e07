-- uses: resume_offsets
SELECT r.*, end_offset - resume_offset AS offset_lag, count(msg_offset) AS unread_messages,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS unread_bytes
FROM resume_offsets r
LEFT JOIN text_messages m ON m.topic = r.topic AND m.msg_partition = r.msg_partition AND msg_offset >= resume_offset
GROUP BY ALL
