-- uses: topic_invoices
SELECT msg_partition, msg_offset, InvoiceNumber, TotalAmount, coalesce(len(items), 0) AS line_rows,
       list_sum([item.TotalValue FOR item IN items]) AS lines_value, has_delivery, City
FROM topic_invoices
