-- The most specific range of each address that lies in one.
-- uses: valid_ranges, flow_addresses
SELECT ip, range_id, net_zone, site
FROM flow_addresses JOIN valid_ranges ON address BETWEEN low AND high
QUALIFY row_number() OVER (PARTITION BY ip ORDER BY prefix DESC, range_id) = 1
