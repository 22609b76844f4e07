-- uses: host_contacts
WITH RECURSIVE edges AS (
    SELECT DISTINCT src, dst FROM host_contacts WHERE src <> dst
), hosts AS (
    SELECT ip, count(*) FILTER (ip = src) AS out_degree, count(*) FILTER (ip = dst) AS in_degree, count(*) OVER () AS n
    FROM (SELECT *, unnest([src, dst]) AS ip FROM edges)
    GROUP BY ip
), scores AS (
    SELECT 0 AS iteration, *, 1 / n AS score FROM hosts
    UNION ALL
    SELECT iteration + 1, ip, out_degree, in_degree, n,
           0.15 / n + 0.85 * (coalesce(inflow, 0) + sum(if(out_degree = 0, score, 0)) OVER () / n)
    FROM scores
    LEFT JOIN (SELECT dst, sum(score / out_degree) AS inflow FROM scores JOIN edges ON src = ip GROUP BY dst)
           ON dst = ip
    WHERE iteration < 20
)
SELECT ip, out_degree, in_degree, score FROM scores WHERE iteration = 20
