-- uses: host_contacts
WITH RECURSIVE reached (ip, hops, entry_ip) USING KEY (ip) AS (
    SELECT DISTINCT dst, 0, dst FROM host_contacts WHERE port_dst = 23
    UNION ALL
    SELECT dst, min(hops) + 1, min(entry_ip)
    FROM reached JOIN host_contacts ON src = ip AND port_dst = 22
    WHERE dst NOT IN (SELECT ip FROM recurring.reached)
    GROUP BY dst
)
SELECT * FROM reached
