-- Where each group resumes in each partition that it has committed in.
WITH commits AS (
    FROM group_offsets
    QUALIFY row_number() OVER (PARTITION BY group_name, topic, msg_partition
                               ORDER BY committed_at DESC, next_offset DESC) = 1
), logs AS (
    SELECT topic, msg_partition, min(msg_offset) AS first_offset, max(msg_offset) + 1 AS end_offset
    FROM text_messages
    GROUP BY ALL
)
SELECT group_name, topic, msg_partition, if(next_offset > end_offset, first_offset, next_offset) AS resume_offset,
       end_offset
FROM commits JOIN logs USING (topic, msg_partition)
