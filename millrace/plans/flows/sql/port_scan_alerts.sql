-- uses: timed_flows
WITH probes AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, started) - unnest([INTERVAL 0 MINUTE, INTERVAL 5 MINUTE]) AS window_start
    FROM timed_flows
    WHERE protocol = 'tcp' AND tcp_flags & 18 = 2 AND ip_src || ip_dst || port_dst || started IS NOT NULL
)
SELECT ip_src, window_start, count(DISTINCT (ip_dst, port_dst)) AS targets, count(DISTINCT ip_dst) AS hosts,
       count(DISTINCT port_dst) AS ports
FROM probes
GROUP BY ALL
HAVING targets >= 20
