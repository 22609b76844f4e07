-- uses: topic_invoices
WITH delays AS (
    SELECT msg_partition,
           max(CreatedTime) OVER (PARTITION BY msg_partition ORDER BY msg_offset) - CreatedTime AS lateness
    FROM topic_invoices
    WHERE CreatedTime IS NOT NULL
)
SELECT msg_partition, wait_seconds, count(*) AS messages,
       count(*) FILTER (lateness > wait_seconds * 1000) AS late_messages, late_messages / messages AS late_share
FROM (SELECT *, unnest([0, 60, 600, 3600, 86400]) AS wait_seconds FROM delays)
GROUP BY msg_partition, wait_seconds
