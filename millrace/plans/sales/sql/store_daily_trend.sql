-- uses: current_invoices
WITH daily AS (
    SELECT StoreID, sale_date, coalesce(sum(TotalAmount), 0) AS revenue
    FROM current_invoices
    WHERE StoreID IS NOT NULL AND CreatedTime IS NOT NULL
    GROUP BY ALL
)
SELECT StoreID, today.sale_date, today.revenue,
       sum(past.revenue) FILTER (today.sale_date - past.sale_date <= 6) / 7 AS average_7d,
       sum(past.revenue) FILTER (past.sale_date >= date_trunc('month', today.sale_date)) AS month_to_date,
       sum(past.revenue) FILTER (today.sale_date - past.sale_date = 7) AS week_before
FROM daily today JOIN daily past USING (StoreID)
WHERE past.sale_date <= today.sale_date
GROUP BY ALL
