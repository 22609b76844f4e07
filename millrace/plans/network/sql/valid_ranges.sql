-- The valid ranges, with their first and last address and their first and last usable host as numbers.
WITH parsed AS (
    SELECT *, TRY_CAST(regexp_split_to_array(cidr, '[./]') AS BIGINT[]) AS part
    FROM ip_ranges
    WHERE regexp_full_match(cidr, '((0|[1-9]\d{0,2})\.){3}(0|[1-9]\d{0,2})/(\d|[12]\d|3[0-2])')
)
SELECT range_id, net_zone, site, part[5] AS prefix,
       ((part[1] * 256 + part[2]) * 256 + part[3]) * 256 + part[4] AS low, low + (4294967296 >> prefix) - 1 AS high,
       if(prefix < 31, low + 1, low) AS first_host, if(prefix < 31, high - 1, high) AS last_host
FROM parsed
WHERE list_max(part) < 256 AND low & ((4294967296 >> prefix) - 1) = 0
