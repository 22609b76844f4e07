-- uses: current_invoices, current_uploads
WITH pairs AS (
    SELECT if(t.origin IS NULL, u.StoreID, t.StoreID) AS StoreID,
           if(t.origin IS NULL, u.sale_date, t.sale_date) AS sale_date,
           t.TotalAmount AS sent, u.TotalAmount AS filed,
           CASE WHEN u.origin IS NULL THEN 'topic'
                WHEN t.origin IS NULL THEN 'upload'
                WHEN coalesce(sent, filed) IS NULL OR abs(sent - filed) <= 0.005::DOUBLE THEN 'agree'
                ELSE 'differ' END AS outcome
    FROM current_invoices t FULL JOIN current_uploads u USING (InvoiceNumber)
)
SELECT StoreID, sale_date,
       count(*) FILTER (outcome = 'agree') AS agreeing, count(*) FILTER (outcome = 'differ') AS differing,
       count(*) FILTER (outcome = 'topic') AS topic_only, count(*) FILTER (outcome = 'upload') AS upload_only,
       coalesce(sum(sent), 0) AS topic_amount, coalesce(sum(filed), 0) AS upload_amount
FROM pairs
GROUP BY ALL
