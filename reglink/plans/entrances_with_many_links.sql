-- Entrances linked to two or more subscriptions.
WITH c AS (
    SELECT egaid, count(*) AS links FROM link WHERE egaid IS NOT NULL GROUP BY egaid HAVING count(*) >= 2
)
SELECT c.egaid, c.links, e.egaid IS NOT NULL AS known, e.postal_code, e.locality
FROM c LEFT JOIN entrance e ON e.egaid = c.egaid
