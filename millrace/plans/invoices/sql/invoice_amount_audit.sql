-- uses: current_invoices
WITH checks AS (
    SELECT InvoiceNumber,
           unnest(['line_count', 'total', 'line_values', 'cgst', 'sgst', 'cess']) AS rule,
           StoreID,
           unnest([NumberOfItems::DOUBLE, TotalAmount,
                   list_sum([i.TotalValue FOR i IN items IF i.ItemPrice * i.ItemQty IS NOT NULL]),
                   CGST, SGST, CESS]) AS stated,
           unnest([len(items)::DOUBLE, list_sum([i.TotalValue FOR i IN items]),
                   list_sum([i.ItemPrice * i.ItemQty FOR i IN items IF i.TotalValue IS NOT NULL]),
                   TotalAmount * 0.025, TotalAmount * 0.025, TotalAmount * 0.00125]) AS expected
    FROM current_invoices
)
SELECT * FROM checks WHERE abs(stated - expected) > 0.01
