-- uses: topic_invoices
SELECT date_trunc('hour', epoch_ms(CreatedTime)) AS window_start, StoreID, count(*) AS invoices,
       coalesce(sum(TotalAmount), 0) AS revenue, count(*) FILTER (DeliveryType = 'HOME-DELIVERY') AS home_deliveries
FROM topic_invoices
WHERE CreatedTime IS NOT NULL
GROUP BY ALL
