-- Repeated combinations of street id and place.
SELECT esid, house_number, postal_code, locality
FROM entrance
GROUP BY esid, house_number, postal_code, locality
HAVING count(*) > 1
