-- uses: current_invoices, current_uploads
SELECT InvoiceNumber, origin, file_name, CreatedTime, StoreID, TotalAmount
FROM (FROM current_invoices UNION ALL FROM current_uploads ANTI JOIN current_invoices USING (InvoiceNumber))
