-- uses: message_texts, resume_offsets
SELECT topic, msg_partition, msg_offset, value_text
FROM message_texts LEFT JOIN (FROM resume_offsets WHERE group_name = 'group1') USING (topic, msg_partition)
WHERE resume_offset IS NULL OR msg_offset >= resume_offset
