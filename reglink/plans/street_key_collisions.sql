-- Postal codes where one street key (name or abbreviation) belongs to two or more streets.
WITH reg AS (
    SELECT e.egaid, e.esid, CAST(e.postal_code AS VARCHAR) AS postal_code,
           trim(lower(e.house_number), ' ') AS house_number,
           regexp_replace(trim(lower(s.name), ' '), '[ \t\n\r\f\v.-]+', '', 'g') AS street_name,
           regexp_replace(trim(lower(s.abbreviation), ' '), '[ \t\n\r\f\v.-]+', '', 'g') AS street_abbreviation
    FROM entrance e
    JOIN street s ON e.esid = s.esid
    WHERE e.egid IN (
        SELECT egid FROM building
        WHERE status IS NOT NULL AND status NOT IN ('unusable', 'demolished', 'unrealised')
    )
),
keyed AS (
    SELECT DISTINCT egaid, esid, postal_code, street_key
    FROM (
        SELECT egaid, esid, postal_code, house_number, street_name AS street_key FROM reg
        UNION ALL
        SELECT egaid, esid, postal_code, house_number, street_abbreviation FROM reg
    )
    WHERE street_key IS NOT NULL AND postal_code IS NOT NULL AND house_number IS NOT NULL
)
SELECT postal_code, street_key, count(DISTINCT esid) AS streets, count(DISTINCT egaid) AS entrances,
       min(esid) AS min_esid, max(esid) AS max_esid
FROM keyed
GROUP BY postal_code, street_key
HAVING count(DISTINCT esid) >= 2
