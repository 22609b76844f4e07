-- uses: current_invoices, current_uploads
SELECT 'invoices' AS topic, StoreID AS key_text, line_text AS value_text
FROM current_uploads
ANTI JOIN current_invoices USING (InvoiceNumber)
JOIN invoice_uploads USING (file_name, line_no)
