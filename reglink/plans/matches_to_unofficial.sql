-- Links to non-official entrances with the number of official ones at the same address.
SELECT l.subscription_id, l.egaid,
       (SELECT count(*) FROM entrance o
        WHERE o.is_official AND o.esid = e.esid AND o.house_number = e.house_number
          AND o.postal_code = e.postal_code) AS alternatives
FROM link l
JOIN entrance e ON e.egaid = l.egaid
WHERE NOT e.is_official
