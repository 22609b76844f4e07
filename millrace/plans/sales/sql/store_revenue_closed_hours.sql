-- uses: topic_invoices
WITH sales AS (
    SELECT *, date_trunc('hour', epoch_ms(CreatedTime)) AS window_start, epoch_ms(window_start) + 3600000 AS hour_end,
           coalesce(hour_end <= max(CreatedTime) OVER (PARTITION BY msg_partition ORDER BY msg_offset) - 3600000, false)
               AS is_late
    FROM topic_invoices WHERE CreatedTime IS NOT NULL
), watermarks AS (
    SELECT coalesce(max(CreatedTime) - 3600000, -9223372036854775807) AS watermark
    FROM (SELECT DISTINCT msg_partition FROM invoice_messages) LEFT JOIN sales USING (msg_partition)
    GROUP BY msg_partition
)
SELECT window_start, StoreID, 'dropped' AS status, msg_partition, msg_offset, 1::BIGINT AS invoices,
       coalesce(TotalAmount, 0) AS revenue
FROM sales WHERE is_late
UNION ALL
SELECT window_start, StoreID, if(hour_end <= (SELECT min(watermark) FROM watermarks), 'closed', 'open'), NULL, NULL,
       count(*), coalesce(sum(TotalAmount), 0)
FROM sales WHERE NOT is_late GROUP BY window_start, hour_end, StoreID
