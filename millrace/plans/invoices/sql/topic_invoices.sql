-- uses: parsed_invoices
SELECT *, epoch_ms(CreatedTime)::DATE AS sale_date
FROM parsed_invoices
WHERE origin = 'topic' AND readable
