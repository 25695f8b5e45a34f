-- Subscriptions whose contact is present but not one JSON object.
SELECT id, state, contact, updated_at
FROM subscription
WHERE contact IS NOT NULL AND NOT CASE WHEN json_valid(contact) THEN json_type(contact) = 'OBJECT' ELSE false END
