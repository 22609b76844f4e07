-- uses: topic_listing
SELECT topic, msg_partition, msg_offset, line FROM topic_listing
