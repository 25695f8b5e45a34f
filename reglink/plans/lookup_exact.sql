-- Entrances equal on raw street name, house number and postal code to the first complete entrance.
WITH p AS (
    SELECT s.name, e.house_number, e.postal_code
    FROM entrance e JOIN street s ON e.esid = s.esid
    WHERE e.house_number IS NOT NULL AND e.postal_code IS NOT NULL
    ORDER BY e.egaid
    LIMIT 1
)
SELECT e.egaid, e.egid, e.esid, e.house_number, e.postal_code, e.locality, e.is_official, s.name, s.abbreviation
FROM entrance e
JOIN street s ON e.esid = s.esid
JOIN p ON s.name = p.name AND e.house_number = p.house_number AND e.postal_code = p.postal_code
