-- uses: topic_invoices
SELECT DISTINCT sha256(msg_value) AS payload_sha256, InvoiceNumber, CreatedTime, StoreID, TotalAmount
FROM topic_invoices
WHERE InvoiceNumber IS NOT NULL
