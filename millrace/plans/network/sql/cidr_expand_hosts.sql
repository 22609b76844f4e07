-- uses: valid_ranges
SELECT range_id, net_zone, host - first_host AS host_index,
       concat_ws('.', host >> 24, (host >> 16) & 255, (host >> 8) & 255, host & 255) AS ip
FROM (SELECT *, unnest(generate_series(first_host, last_host)) AS host FROM valid_ranges)
