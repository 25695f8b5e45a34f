-- The link row of the smallest linked subscription id.
SELECT subscription_id, egaid, updated_at FROM link
WHERE subscription_id = (SELECT min(subscription_id) FROM link)
