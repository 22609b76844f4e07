-- uses: current_invoices
WITH cards AS (
    SELECT CustomerCardNo, max(CreatedTime) AS last_created, count(*) AS invoices,
           coalesce(sum(TotalAmount), 0) AS spend
    FROM current_invoices
    WHERE CustomerCardNo IS NOT NULL AND CreatedTime IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY last_created) - 1) // count(*) OVER ())::INTEGER AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY invoices) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY round(spend, 2)) - 1) // count(*) OVER ())::INTEGER AS spend_score
FROM cards
