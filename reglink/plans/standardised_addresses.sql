-- Typed address beside the register address of each linked subscription.
WITH s AS (
    SELECT id, CASE WHEN json_valid(contact) AND json_type(contact) = 'OBJECT' THEN contact END AS obj
    FROM subscription
)
SELECT l.subscription_id, l.egaid,
       obj ->> '$.street' AS typed_street, obj ->> '$.streetNumber' AS typed_number,
       obj ->> '$.zip' AS typed_zip, obj ->> '$.city' AS typed_city,
       st.name AS street, e.house_number, e.postal_code, e.locality
FROM link l
JOIN s ON s.id = l.subscription_id
JOIN entrance e ON e.egaid = l.egaid
JOIN street st ON st.esid = e.esid
