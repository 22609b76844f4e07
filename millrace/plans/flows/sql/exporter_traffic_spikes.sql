-- uses: distinct_flows
WITH hourly AS (
    SELECT peer_ip_src, date_trunc('hour', ended) AS hour_start, coalesce(sum(bytes), 0)::BIGINT AS bytes
    FROM distinct_flows
    WHERE peer_ip_src IS NOT NULL AND ended IS NOT NULL
    GROUP BY ALL
)
SELECT *, sum(bytes) OVER recent / 12 AS baseline, bytes / baseline AS ratio
FROM hourly
WINDOW recent AS (PARTITION BY peer_ip_src ORDER BY hour_start
                  RANGE BETWEEN INTERVAL 12 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING)
QUALIFY hour_start >= min(hour_start) OVER (PARTITION BY peer_ip_src) + INTERVAL 12 HOUR
    AND baseline > 0 AND bytes > 5 * baseline
