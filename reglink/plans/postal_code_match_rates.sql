-- Share of subscriptions linked to an entrance per typed postal-code key.
WITH s AS (
    SELECT id,
           left(CASE WHEN json_valid(contact) AND json_type(contact) = 'OBJECT' THEN contact END ->> '$.zip', 4)
               AS postal_code
    FROM subscription
)
SELECT s.postal_code, count(*) AS subscriptions, count(l.egaid) AS matched,
       count(l.egaid) / count(*) AS match_rate
FROM s LEFT JOIN link l ON l.subscription_id = s.id
GROUP BY s.postal_code
