-- uses: current_invoices
SELECT (3 - bit_count(grouping(State, City, PinCode)))::INTEGER AS depth, State, City, PinCode, count(*) AS invoices,
       count(DISTINCT CustomerCardNo) AS cards, coalesce(sum(TotalAmount), 0) AS revenue
FROM current_invoices
WHERE DeliveryType = 'HOME-DELIVERY'
GROUP BY ROLLUP (State, City, PinCode)
HAVING count(*) > 0
