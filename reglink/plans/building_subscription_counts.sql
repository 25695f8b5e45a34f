-- Linked entrances, link rows and running subscriptions per building id.
SELECT e.egid, count(DISTINCT e.egaid) AS entrances, count(*) AS subscriptions,
       count(*) FILTER (WHERE s.state = 'RUNNING') AS running
FROM link l
JOIN entrance e ON e.egaid = l.egaid
LEFT JOIN subscription s ON s.id = l.subscription_id
GROUP BY e.egid
