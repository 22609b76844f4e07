-- uses: current_invoices
WITH sales AS (
    SELECT translate(COLUMNS(['CustomerType', 'PaymentMethod', 'DeliveryType']),
                     'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), TotalAmount
    FROM current_invoices
)
SELECT grouping(CustomerType, PaymentMethod, DeliveryType)::INTEGER AS rolled_up,
       CustomerType, PaymentMethod, DeliveryType,
       count(*) AS invoices, coalesce(sum(TotalAmount), 0) AS revenue, median(TotalAmount) AS median_amount
FROM sales
GROUP BY CUBE (CustomerType, PaymentMethod, DeliveryType)
HAVING count(*) > 0
