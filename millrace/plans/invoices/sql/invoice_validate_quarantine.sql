-- uses: parsed_invoices
SELECT msg_partition, msg_offset, InvoiceNumber,
       CASE WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'no_payload'
            WHEN NOT readable THEN 'unreadable'
            WHEN InvoiceNumber IS NULL THEN 'no_number'
            WHEN CreatedTime IS NULL THEN 'no_time'
            WHEN coalesce(len(items), 0) = 0 THEN 'no_lines'
            WHEN list_bool_or([i.ItemCode IS NULL OR i.ItemPrice IS NULL OR i.ItemQty IS NULL OR i.TotalValue IS NULL
                               FOR i IN items]) THEN 'bad_line'
            ELSE 'ok' END AS status
FROM parsed_invoices
WHERE origin = 'topic'
