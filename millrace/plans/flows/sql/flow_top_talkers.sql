-- uses: distinct_flows
WITH sources AS (
    SELECT date_trunc('hour', ended) AS hour_start, ip_src, coalesce(sum(bytes), 0)::BIGINT AS bytes,
           count(*) AS records, count(DISTINCT ip_dst) AS destinations
    FROM distinct_flows
    WHERE ip_src IS NOT NULL AND ended IS NOT NULL
    GROUP BY ALL
)
SELECT hour_start, (row_number() OVER (PARTITION BY hour_start ORDER BY bytes DESC, ip_src))::INTEGER AS rank,
       ip_src, bytes, records, destinations, bytes / nullif(sum(bytes) OVER (PARTITION BY hour_start), 0) AS share
FROM sources
QUALIFY rank <= 10
