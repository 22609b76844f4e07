-- uses: parsed_invoices
SELECT msg_partition, msg_offset, InvoiceNumber, CreatedTime, StoreID, PosID, CashierID, CustomerType, CustomerCardNo,
       TotalAmount, NumberOfItems, PaymentMethod, CGST, SGST, CESS, DeliveryType,
       AddressLine, City, State, PinCode, ContactNumber
FROM parsed_invoices
WHERE origin = 'topic'
