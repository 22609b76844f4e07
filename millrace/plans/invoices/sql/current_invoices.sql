-- uses: topic_invoices
SELECT *
FROM topic_invoices
WHERE InvoiceNumber IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY InvoiceNumber ORDER BY msg_time DESC, msg_partition DESC, msg_offset DESC) = 1
