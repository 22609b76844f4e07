-- uses: timed_flows
WITH paced AS (
    SELECT *, epoch_us(started - lag(started) OVER (PARTITION BY ip_src, ip_dst, port_dst ORDER BY started)) AS pause
    FROM (SELECT DISTINCT ip_src, ip_dst, port_dst, started FROM timed_flows)
    WHERE ip_src || ip_dst || port_dst || started IS NOT NULL
)
SELECT ip_src, ip_dst, port_dst, count(*) AS calls, avg(pause / 1e6) AS mean_seconds,
       stddev_pop(pause / 1e6) AS spread_seconds, min(started) AS first_call, max(started) AS last_call
FROM paced
GROUP BY ALL
HAVING calls >= 10 AND spread_seconds <= 0.2 * mean_seconds
