-- uses: topic_invoices
SELECT InvoiceNumber, CreatedTime, StoreID, PosID, CustomerType, PaymentMethod, DeliveryType, City, State, PinCode,
       unnest(items, recursive := true)
FROM topic_invoices
