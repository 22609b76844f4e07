-- uses: topic_flows
SELECT ip, min(msg_time) AS first_seen, max(msg_time) AS last_seen,
       count(*) FILTER (sends) AS records_out, coalesce(sum(bytes) FILTER (sends), 0)::BIGINT AS bytes_out,
       count(*) FILTER (NOT sends) AS records_in, coalesce(sum(bytes) FILTER (NOT sends), 0)::BIGINT AS bytes_in
FROM (SELECT msg_time, bytes, unnest([ip_src, ip_dst]) AS ip, unnest([true, false]) AS sends FROM topic_flows)
WHERE ip <> ''
GROUP BY ip
