-- Running subscriptions with any link row.
WITH s AS (
    SELECT id, state, CASE WHEN json_valid(contact) AND json_type(contact) = 'OBJECT' THEN contact END AS obj
    FROM subscription
)
SELECT l.subscription_id, l.egaid,
       obj ->> '$.firstName' AS first_name, obj ->> '$.lastName' AS last_name, obj ->> '$.street' AS street,
       obj ->> '$.streetNumber' AS street_number, obj ->> '$.zip' AS postal_code, obj ->> '$.city' AS city
FROM link l JOIN s ON l.subscription_id = s.id
WHERE s.state = 'RUNNING'
