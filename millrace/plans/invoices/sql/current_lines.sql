-- uses: current_invoices
SELECT InvoiceNumber, generate_subscripts(items, 1)::INTEGER AS line_no, CreatedTime, sale_date, StoreID,
       CustomerCardNo, unnest(items, recursive := true)
FROM current_invoices
