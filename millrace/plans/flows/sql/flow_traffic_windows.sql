-- uses: topic_flows
WITH windowed AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, instants[2]) - unnest([INTERVAL 0 MINUTE, INTERVAL 5 MINUTE]) AS window_start,
           translate(ip_proto, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS ip_proto,
           flows, packets, bytes
    FROM topic_flows
    WHERE instants[2] IS NOT NULL
)
SELECT window_start, ip_proto, count(*) AS records, sum(flows)::BIGINT AS flows, sum(packets)::BIGINT AS packets,
       sum(bytes)::BIGINT AS bytes, sum(bytes) * 8 / 600 AS bits_per_second
FROM windowed
GROUP BY ALL
