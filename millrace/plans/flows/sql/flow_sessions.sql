-- uses: timed_flows
WITH marked AS (
    SELECT *, started > lag(started) OVER (PARTITION BY ip_src, ip_dst ORDER BY started) + INTERVAL 5 MINUTE AS opens
    FROM timed_flows
    WHERE ip_src IS NOT NULL AND ip_dst IS NOT NULL AND started IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY ip_src, ip_dst ORDER BY started) AS session_no FROM marked
)
SELECT ip_src, ip_dst, min(started) AS first_start, max(started) AS last_start, count(*) AS records,
       coalesce(sum(packets), 0)::BIGINT AS packets, coalesce(sum(bytes), 0)::BIGINT AS bytes
FROM numbered
GROUP BY ip_src, ip_dst, session_no
