-- Change-feed rows delivered more than once.
SELECT id, state, contact, changed_at, received_at, count(*) AS copies
FROM subscription_change
GROUP BY ALL
HAVING count(*) > 1
