-- Subscriptions with a contact and no link row.
WITH s AS (
    SELECT id, contact, CASE WHEN json_valid(contact) AND json_type(contact) = 'OBJECT' THEN contact END AS obj
    FROM subscription
)
SELECT s.id AS subscription_id,
       obj ->> '$.firstName' AS first_name, obj ->> '$.lastName' AS last_name, obj ->> '$.street' AS street,
       obj ->> '$.streetNumber' AS street_number, obj ->> '$.zip' AS postal_code, obj ->> '$.city' AS city
FROM s LEFT JOIN link l ON l.subscription_id = s.id
WHERE l.subscription_id IS NULL AND s.contact IS NOT NULL
