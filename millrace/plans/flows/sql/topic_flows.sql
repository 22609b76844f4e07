-- uses: avro_datums
SELECT msg_partition, msg_offset, timezone('UTC', msg_time) AS msg_time, fields IS NOT NULL AS decodes,
       fields[1] AS event_type, fields[2] AS peer_ip_src, fields[3] AS ip_src, fields[4] AS ip_dst,
       fields[5]::BIGINT AS port_src, fields[6]::BIGINT AS port_dst, fields[7]::BIGINT AS tcp_flags,
       fields[8] AS ip_proto, fields[9] AS timestamp_start, fields[10] AS timestamp_end,
       fields[11] AS timestamp_arrival, fields[12]::BIGINT AS export_proto_seqno,
       fields[13]::BIGINT AS export_proto_version, fields[14]::BIGINT AS packets, fields[15]::BIGINT AS flows,
       fields[16]::BIGINT AS bytes, fields[17] AS writer_id,
       [TRY_CAST(regexp_extract(written, '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{6})?$') AS TIMESTAMP)
        FOR written IN fields[9:10]] AS instants
FROM avro_datums
WHERE source = 'flow'
