WITH lines AS (
    SELECT l_orderkey, l_linenumber, l_partkey, p_name, if(isfinite(l_extendedprice), l_extendedprice, NULL) AS TotalValue,
           if(l_quantity = floor(l_quantity), TRY_CAST(l_quantity AS INTEGER), NULL) AS ItemQty
    FROM lineitem LEFT JOIN part ON p_partkey = l_partkey
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY l_orderkey ORDER BY l_linenumber, l_partkey, ItemQty, TotalValue) AS place
    FROM lines
)
SELECT 'invoices' AS topic, o_orderkey::VARCHAR AS InvoiceNumber, o_custkey::VARCHAR AS CustomerCardNo,
       epoch_ms(o_orderdate) AS CreatedTime, if(isfinite(o_totalprice), o_totalprice, NULL) AS TotalAmount,
       (count(place) OVER (PARTITION BY o_orderkey))::INTEGER AS NumberOfItems, place::INTEGER AS line_no,
       l_partkey::VARCHAR AS ItemCode, p_name AS ItemDescription, TotalValue / nullif(ItemQty, 0) AS ItemPrice,
       ItemQty, TotalValue
FROM orders LEFT JOIN numbered ON l_orderkey = o_orderkey
