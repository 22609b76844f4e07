-- uses: flow_decode_stream
SELECT 'netflow_json' AS topic, ip_src AS key_text, to_json(flow)::VARCHAR AS value_text
FROM flow_decode_stream flow
WHERE ip_src IS NOT NULL
