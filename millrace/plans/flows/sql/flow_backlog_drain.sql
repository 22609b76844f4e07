-- uses: topic_flows
SELECT msg_partition, msg_offset, instants[2]::DATE AS flow_date, ip_src, ip_dst, instants[1] AS start_time,
       instants[2] AS end_time, epoch_us(end_time) - epoch_us(start_time) AS duration_us, bytes
FROM topic_flows
WHERE decodes
