-- uses: timed_flows
SELECT peer_ip_src, arrived AS silent_from,
       lead(arrived) OVER (PARTITION BY peer_ip_src ORDER BY arrived) AS resumed_at,
       epoch_us(coalesce(resumed_at, max(arrived) OVER ())) - epoch_us(arrived) AS silent_us
FROM (SELECT DISTINCT peer_ip_src, arrived FROM timed_flows WHERE peer_ip_src IS NOT NULL AND arrived IS NOT NULL)
QUALIFY silent_us > 15 * 60 * 1000000
