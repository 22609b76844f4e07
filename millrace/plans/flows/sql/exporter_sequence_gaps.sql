WITH steps AS (
    SELECT *, export_proto_seqno - lag(export_proto_seqno) OVER link AS step
    FROM (SELECT DISTINCT peer_ip_src, writer_id, export_proto_seqno FROM flow_records)
    WHERE peer_ip_src IS NOT NULL AND writer_id IS NOT NULL AND export_proto_seqno IS NOT NULL
    WINDOW link AS (PARTITION BY peer_ip_src, writer_id ORDER BY export_proto_seqno)
)
SELECT peer_ip_src, writer_id, count(*) AS received, count(*) FILTER (step BETWEEN 2 AND 1000000) AS gaps,
       count(*) FILTER (step > 1000000) AS jumps,
       coalesce(sum(step - 1) FILTER (step <= 1000000), 0)::BIGINT AS missing,
       missing / (missing + received) AS loss_rate
FROM steps
GROUP BY peer_ip_src, writer_id
