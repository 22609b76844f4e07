-- Every topic message and uploaded line with its invoice fields. A mistyped field is null.
WITH payloads AS (
    SELECT 'topic' AS origin, msg_partition, msg_offset, msg_time, msg_value, decode(msg_value, 'replace') AS payload
    FROM invoice_messages
    UNION ALL BY NAME
    SELECT 'upload' AS origin, file_name, line_no, uploaded_at, line_text AS payload
    FROM invoice_uploads
), documents AS (
    SELECT * EXCLUDE (payload),
           CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') THEN payload::JSON END AS doc
    FROM payloads
)
SELECT *,
       doc IS NOT NULL AS readable,
       doc ->> 'InvoiceNumber' AS InvoiceNumber,
       CASE WHEN json_type(doc, 'CreatedTime') LIKE '%BIGINT' THEN TRY_CAST(doc ->> 'CreatedTime' AS BIGINT) END
           AS CreatedTime,
       doc ->> 'StoreID' AS StoreID,
       doc ->> 'PosID' AS PosID,
       doc ->> 'CashierID' AS CashierID,
       doc ->> 'CustomerType' AS CustomerType,
       doc ->> 'CustomerCardNo' AS CustomerCardNo,
       TRY_CAST((doc -> 'TotalAmount')::VARCHAR AS DOUBLE) AS TotalAmount,
       CASE WHEN json_type(doc, 'NumberOfItems') LIKE '%BIGINT' THEN TRY_CAST(doc ->> 'NumberOfItems' AS INTEGER) END
           AS NumberOfItems,
       doc ->> 'PaymentMethod' AS PaymentMethod,
       TRY_CAST((doc -> 'CGST')::VARCHAR AS DOUBLE) AS CGST,
       TRY_CAST((doc -> 'SGST')::VARCHAR AS DOUBLE) AS SGST,
       TRY_CAST((doc -> 'CESS')::VARCHAR AS DOUBLE) AS CESS,
       doc ->> 'DeliveryType' AS DeliveryType,
       coalesce(json_type(doc, 'DeliveryAddress') = 'OBJECT', false) AS has_delivery,
       doc ->> '$.DeliveryAddress.AddressLine' AS AddressLine,
       doc ->> '$.DeliveryAddress.City' AS City,
       doc ->> '$.DeliveryAddress.State' AS State,
       doc ->> '$.DeliveryAddress.PinCode' AS PinCode,
       doc ->> '$.DeliveryAddress.ContactNumber' AS ContactNumber,
       CASE WHEN json_type(doc, 'InvoiceLineItems') = 'ARRAY' THEN [
           {
               'ItemCode': item ->> 'ItemCode',
               'ItemDescription': item ->> 'ItemDescription',
               'ItemPrice': TRY_CAST(json_extract(item, 'ItemPrice')::VARCHAR AS DOUBLE),
               'ItemQty': CASE WHEN json_type(item, 'ItemQty') LIKE '%BIGINT'
                               THEN TRY_CAST(item ->> 'ItemQty' AS INTEGER) END,
               'TotalValue': TRY_CAST(json_extract(item, 'TotalValue')::VARCHAR AS DOUBLE)
           }
           FOR item IN json_extract(doc, '$.InvoiceLineItems[*]')
       ] END AS items
FROM documents
