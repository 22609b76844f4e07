-- uses: basket_items
WITH RECURSIVE bar AS (
    SELECT count(DISTINCT InvoiceNumber) AS total, greatest(5, total / 200) AS needed FROM basket_items
), held AS (
    SELECT InvoiceNumber, [ItemCode] AS codes
    FROM basket_items
    QUALIFY count(*) OVER (PARTITION BY ItemCode) >= (SELECT needed FROM bar)
    UNION ALL
    SELECT InvoiceNumber, list_append(codes, ItemCode)
    FROM held JOIN basket_items USING (InvoiceNumber)
    WHERE ItemCode > codes[-1]
    QUALIFY count(*) OVER (PARTITION BY codes, ItemCode) >= (SELECT needed FROM bar)
)
SELECT array_to_string(codes, ',') AS item_codes, len(codes)::INTEGER AS set_size, count(*) AS baskets,
       count(*) / (SELECT total FROM bar) AS support
FROM held
GROUP BY codes
