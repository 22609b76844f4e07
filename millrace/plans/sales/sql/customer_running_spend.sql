-- uses: topic_invoices
WITH charges AS (
    SELECT *
    FROM topic_invoices
    WHERE CustomerCardNo IS NOT NULL AND InvoiceNumber IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY CustomerCardNo, InvoiceNumber
                               ORDER BY msg_time DESC, msg_partition DESC, msg_offset DESC) = 1
)
SELECT CustomerCardNo, count(*) AS invoices, coalesce(sum(TotalAmount), 0) AS spend,
       min(CreatedTime) AS first_created, max(CreatedTime) AS last_created
FROM charges
GROUP BY ALL
