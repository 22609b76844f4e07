-- uses: current_lines
WITH sold AS (
    SELECT StoreID, ItemCode, coalesce(sum(TotalValue), 0) AS revenue, coalesce(sum(ItemQty), 0)::BIGINT AS units,
           count(DISTINCT InvoiceNumber) AS invoices
    FROM current_lines
    WHERE StoreID IS NOT NULL AND ItemCode IS NOT NULL
    GROUP BY ALL
)
SELECT StoreID, (row_number() OVER (PARTITION BY StoreID ORDER BY round(revenue, 2) DESC, ItemCode))::INTEGER AS rank,
       ItemCode, revenue, units, invoices
FROM sold
QUALIFY rank <= 5
