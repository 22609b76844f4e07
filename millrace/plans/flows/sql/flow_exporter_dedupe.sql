-- uses: distinct_flows
SELECT record_id, peer_ip_src, bytes, count(*) OVER flow AS records, count(DISTINCT peer_ip_src) OVER flow AS exporters
FROM distinct_flows
WINDOW flow AS (
    PARTITION BY ip_src, ip_dst, port_src, port_dst, protocol, started,
                 CASE WHEN ip_src || ip_dst || port_src || port_dst || protocol || started IS NULL THEN record_id END
)
QUALIFY row_number() OVER (flow ORDER BY bytes DESC NULLS LAST, record_id) = 1
