-- uses: address_ranges
SELECT s.site AS src_site, d.site AS dst_site, count(*) AS records,
       coalesce(sum(packets), 0)::BIGINT AS packets, coalesce(sum(bytes), 0)::BIGINT AS bytes
FROM (SELECT DISTINCT * FROM flow_records)
LEFT JOIN address_ranges s ON s.ip = ip_src
LEFT JOIN address_ranges d ON d.ip = ip_dst
GROUP BY ALL
