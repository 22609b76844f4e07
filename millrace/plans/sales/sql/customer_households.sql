-- uses: topic_invoices
WITH RECURSIVE contacts AS (
    SELECT DISTINCT CustomerCardNo AS card, nullif(ContactNumber, '') AS contact
    FROM topic_invoices
    WHERE CustomerCardNo <> ''
), labels (card, household) USING KEY (card) AS (
    SELECT DISTINCT card, card FROM contacts
    UNION ALL
    SELECT known.card, min(changed.household)
    FROM labels changed
    JOIN contacts own ON own.card = changed.card
    JOIN contacts other ON other.contact = own.contact
    JOIN recurring.labels known ON known.card = other.card AND changed.household < known.household
    GROUP BY known.card
)
SELECT card AS CustomerCardNo, household, count(*) OVER (PARTITION BY household) AS cards
FROM labels
