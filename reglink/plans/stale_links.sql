-- Links to entrances whose building is missing or not usable.
SELECT l.subscription_id, l.egaid, e.egid,
       CASE WHEN NOT EXISTS (SELECT 1 FROM building b WHERE b.egid = e.egid) THEN 'no_building'
            ELSE 'not_usable' END AS reason
FROM link l
JOIN entrance e ON e.egaid = l.egaid
WHERE NOT EXISTS (
    SELECT 1 FROM building b
    WHERE b.egid = e.egid AND b.status IS NOT NULL
      AND b.status NOT IN ('unusable', 'demolished', 'unrealised')
)
