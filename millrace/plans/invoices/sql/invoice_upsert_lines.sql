-- uses: current_lines
SELECT InvoiceNumber, line_no, CreatedTime, StoreID, ItemCode, ItemPrice, ItemQty, TotalValue
FROM current_lines
