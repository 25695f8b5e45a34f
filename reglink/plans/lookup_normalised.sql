-- Official entrances meeting a typed address on normalised abbreviation, house and postal keys.
WITH p AS (
    SELECT upper(s.abbreviation) AS street, ' ' || upper(e.house_number) || ' ' AS house,
           CAST(e.postal_code AS VARCHAR) || '12' AS zip
    FROM entrance e JOIN street s ON e.esid = s.esid
    WHERE e.is_official AND s.abbreviation IS NOT NULL AND e.house_number IS NOT NULL
      AND e.postal_code IS NOT NULL
    ORDER BY e.egaid
    LIMIT 1
)
SELECT e.egaid, e.egid, e.esid, e.house_number, e.postal_code, e.locality, e.is_official, s.name, s.abbreviation
FROM entrance e
JOIN street s ON e.esid = s.esid
JOIN p ON regexp_replace(trim(lower(s.abbreviation), ' '), '[ \t\n\r\f\v.-]+', '', 'g')
        = regexp_replace(trim(lower(p.street), ' '), '[ \t\n\r\f\v.-]+', '', 'g')
      AND trim(lower(e.house_number), ' ') = trim(lower(p.house), ' ')
      AND CAST(e.postal_code AS VARCHAR) = left(p.zip, 4)
WHERE e.is_official
