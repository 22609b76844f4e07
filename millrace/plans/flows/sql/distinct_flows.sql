-- uses: timed_flows
SELECT DISTINCT * FROM timed_flows
