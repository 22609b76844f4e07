-- uses: distinct_flows
SELECT q.record_id AS request_id, a.record_id AS reply_id, epoch_us(a.started) - epoch_us(q.started) AS delay_us
FROM distinct_flows q
LEFT JOIN distinct_flows a
       ON a.ip_src = q.ip_dst AND a.ip_dst = q.ip_src AND a.port_src = q.port_dst AND a.port_dst = q.port_src
      AND a.protocol = q.protocol AND a.started BETWEEN q.started AND q.started + INTERVAL 5 SECOND
WHERE q.port_src > q.port_dst AND q.ip_src || q.ip_dst || q.protocol || q.started IS NOT NULL
