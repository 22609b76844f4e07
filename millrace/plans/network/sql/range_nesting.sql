-- uses: valid_ranges
SELECT r.range_id,
       first(o.range_id ORDER BY o.prefix DESC, o.range_id) FILTER (o.prefix < r.prefix) AS parent_id,
       (count(DISTINCT o.prefix) - 1)::INTEGER AS depth,
       nullif(min(o.range_id) FILTER (o.prefix = r.prefix), r.range_id) AS duplicate_of,
       coalesce(bool_or(o.net_zone <> r.net_zone), false) AS zone_conflict
FROM valid_ranges r JOIN valid_ranges o ON o.low <= r.low AND r.high <= o.high
GROUP BY r.range_id
