-- uses: topic_flows
SELECT * EXCLUDE (msg_partition, msg_offset, msg_time, decodes, instants) FROM topic_flows
