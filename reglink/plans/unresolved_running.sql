-- Running subscriptions that are pending or failed.
WITH s AS (
    SELECT id, state, CASE WHEN json_valid(contact) AND json_type(contact) = 'OBJECT' THEN contact END AS obj
    FROM subscription
)
SELECT s.id AS subscription_id,
       obj ->> '$.firstName' AS first_name, obj ->> '$.lastName' AS last_name, obj ->> '$.street' AS street,
       obj ->> '$.streetNumber' AS street_number, obj ->> '$.zip' AS postal_code, obj ->> '$.city' AS city,
       l.egaid
FROM s LEFT JOIN link l ON l.subscription_id = s.id
WHERE s.state = 'RUNNING' AND l.egaid IS NULL
