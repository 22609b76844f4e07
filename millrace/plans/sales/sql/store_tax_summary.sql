-- uses: current_invoices
SELECT StoreID, date_trunc('month', sale_date)::DATE AS month_start, count(*) AS invoices,
       coalesce(sum(TotalAmount) FILTER (TotalAmount > 0), 0) AS sold_amount,
       coalesce(sum(TotalAmount) FILTER (TotalAmount < 0), 0) AS returned_amount,
       coalesce(sum(CGST), 0) AS CGST, coalesce(sum(SGST), 0) AS SGST, coalesce(sum(CESS), 0) AS CESS,
       count(*) FILTER (TotalAmount + CGST + SGST + CESS IS NULL) AS incomplete
FROM current_invoices
GROUP BY ALL
