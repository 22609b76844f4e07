-- uses: distinct_flows
WITH touched AS (
    SELECT peer_ip_src, bytes, epoch_us(started) AS low, epoch_us(ended) AS high,
           unnest(generate_series(time_bucket(INTERVAL 5 MINUTE, started), ended, INTERVAL 5 MINUTE)) AS slot
    FROM distinct_flows
    WHERE peer_ip_src IS NOT NULL AND bytes > 0 AND ended >= started
), slots AS (
    SELECT peer_ip_src, slot,
           sum(bytes * if(low = high, 1,
                          (least(high, epoch_us(slot) + 300000000) - greatest(low, epoch_us(slot))) / (high - low)))
               AS carried
    FROM touched
    GROUP BY ALL
    HAVING carried > 0
)
SELECT peer_ip_src, slot::DATE AS flow_date, sum(carried) AS bytes,
       list_sort(list_resize(list(carried), 288, 0))[274] * 8 / 300 AS p95_bps, max(carried) * 8 / 300 AS peak_bps
FROM slots
GROUP BY ALL
