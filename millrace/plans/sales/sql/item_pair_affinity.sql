-- uses: basket_items
WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY ItemCode) AS holding FROM basket_items
)
SELECT a.ItemCode AS item_a, b.ItemCode AS item_b, count(*) AS baskets, a.holding AS baskets_a, b.holding AS baskets_b,
       count(*) / a.holding AS confidence,
       count(*) * (SELECT count(DISTINCT InvoiceNumber) FROM basket_items) / (a.holding * b.holding) AS lift
FROM counted a JOIN counted b ON a.InvoiceNumber = b.InvoiceNumber AND a.ItemCode < b.ItemCode
GROUP BY a.ItemCode, b.ItemCode, a.holding, b.holding
HAVING count(*) >= 3
