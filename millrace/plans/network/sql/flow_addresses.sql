-- The distinct IPv4 addresses of all flows, with their numbers.
-- uses: topic_flows
WITH parsed AS (
    SELECT ip, TRY_CAST(string_split(ip, '.') AS BIGINT[]) AS part
    FROM (SELECT unnest([ip_src, ip_dst]) AS ip FROM flow_records
          UNION SELECT unnest([ip_src, ip_dst]) FROM topic_flows)
    WHERE regexp_full_match(ip, '((0|[1-9]\d{0,2})\.){3}(0|[1-9]\d{0,2})')
)
SELECT ip, ((part[1] * 256 + part[2]) * 256 + part[3]) * 256 + part[4] AS address
FROM parsed
WHERE list_max(part) < 256
