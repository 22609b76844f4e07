-- uses: current_lines
SELECT back.InvoiceNumber, back.line_no, back.CustomerCardNo, back.CreatedTime, back.ItemCode, back.ItemQty,
       back.ItemPrice, sold.InvoiceNumber AS bought_invoice, sold.line_no AS bought_line,
       sold.CreatedTime AS bought_time, sold.ItemQty AS bought_qty, sold.ItemPrice AS bought_price
FROM (FROM current_lines WHERE ItemQty < 0) AS back
LEFT JOIN (FROM current_lines WHERE ItemQty > 0) AS sold
    ON sold.CustomerCardNo = back.CustomerCardNo AND sold.ItemCode = back.ItemCode
    AND sold.CreatedTime < back.CreatedTime
QUALIFY row_number() OVER (
    PARTITION BY back.InvoiceNumber, back.line_no
    ORDER BY sold.CreatedTime DESC, sold.InvoiceNumber DESC, sold.line_no DESC
) = 1
