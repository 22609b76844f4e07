-- uses: valid_ranges, flow_addresses
WITH sent AS (
    SELECT address, bytes FROM (SELECT DISTINCT * FROM flow_records) JOIN flow_addresses ON ip = ip_src
)
SELECT range_id, last_host - first_host + 1 AS usable_hosts, count(DISTINCT address) AS active_hosts,
       coalesce(sum(bytes), 0)::BIGINT AS bytes_sent, active_hosts / usable_hosts AS utilization
FROM valid_ranges LEFT JOIN sent ON address BETWEEN first_host AND last_host
GROUP BY range_id, first_host, last_host
