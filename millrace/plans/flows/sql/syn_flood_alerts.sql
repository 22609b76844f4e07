-- uses: distinct_flows
SELECT ip_dst, date_trunc('minute', started) AS window_start, count(*) AS tcp_records,
       count(*) FILTER (tcp_flags & 18 = 2) AS half_open, count(DISTINCT ip_src) FILTER (tcp_flags & 18 = 2) AS sources
FROM distinct_flows
WHERE protocol = 'tcp' AND ip_dst IS NOT NULL AND tcp_flags IS NOT NULL AND started IS NOT NULL
GROUP BY ALL
HAVING half_open >= 20 AND 5 * half_open >= 4 * tcp_records
