-- uses: host_contacts
WITH RECURSIVE links AS (
    SELECT src, dst FROM host_contacts UNION SELECT dst, src FROM host_contacts
), labels (ip, component) USING KEY (ip) AS (
    SELECT DISTINCT src, src FROM links
    UNION ALL
    SELECT known.ip, min(changed.component)
    FROM labels changed
    JOIN links ON src = changed.ip
    JOIN recurring.labels known ON known.ip = dst AND changed.component < known.component
    GROUP BY known.ip
)
SELECT ip, component, count(*) OVER (PARTITION BY component) AS hosts FROM labels
