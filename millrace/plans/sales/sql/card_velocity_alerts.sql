-- uses: topic_invoices
SELECT DISTINCT this.CustomerCardNo, this.InvoiceNumber, this.StoreID, this.CreatedTime
FROM topic_invoices this JOIN topic_invoices other USING (CustomerCardNo)
WHERE this.InvoiceNumber IS NOT NULL AND other.InvoiceNumber IS NOT NULL AND this.StoreID <> other.StoreID
  AND this.CreatedTime - other.CreatedTime BETWEEN 0 AND 600000
