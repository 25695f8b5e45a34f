-- Match keys of subscriptions without a link row.
WITH sub AS (
    SELECT id,
           CASE WHEN json_valid(contact) AND json_type(contact) = 'OBJECT' THEN contact END AS obj
    FROM subscription s
    WHERE NOT EXISTS (SELECT 1 FROM link l WHERE l.subscription_id = s.id)
)
SELECT id,
       regexp_replace(trim(lower(obj ->> '$.street'), ' '), '[ \t\n\r\f\v.-]+', '', 'g') AS street_name,
       regexp_replace(trim(lower(obj ->> '$.city'), ' '), '[ \t\n\r\f\v.-]+', '', 'g') AS locality,
       trim(lower(obj ->> '$.streetNumber'), ' ') AS house_number,
       left(obj ->> '$.zip', 4) AS postal_code
FROM sub
