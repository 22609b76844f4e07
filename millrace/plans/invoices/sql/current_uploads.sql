-- uses: parsed_invoices
SELECT *, epoch_ms(CreatedTime)::DATE AS sale_date
FROM parsed_invoices
WHERE origin = 'upload' AND InvoiceNumber IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY InvoiceNumber ORDER BY uploaded_at DESC, file_name DESC, line_no DESC) = 1
