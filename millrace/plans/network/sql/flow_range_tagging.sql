-- uses: topic_flows, address_ranges
SELECT msg_partition, msg_offset, s.range_id AS src_range_id, s.net_zone AS src_zone,
       d.range_id AS dst_range_id, d.net_zone AS dst_zone,
       CASE [src_zone, dst_zone] WHEN ['internal', 'external'] THEN 'outbound'
                                 WHEN ['external', 'internal'] THEN 'inbound'
                                 WHEN ['internal', 'internal'] THEN 'internal'
                                 WHEN ['external', 'external'] THEN 'transit'
                                 ELSE 'unknown' END AS direction
FROM topic_flows
LEFT JOIN address_ranges s ON s.ip = ip_src
LEFT JOIN address_ranges d ON d.ip = ip_dst
WHERE decodes
