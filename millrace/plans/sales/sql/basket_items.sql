-- uses: current_lines
SELECT DISTINCT InvoiceNumber, ItemCode FROM current_lines WHERE ItemCode IS NOT NULL
