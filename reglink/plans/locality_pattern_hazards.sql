-- Register entrances whose locality key is empty or holds LIKE wildcards or a backslash.
WITH reg AS (
    SELECT e.egaid, e.locality,
           regexp_replace(trim(lower(e.locality), ' '), '[ \t\n\r\f\v.-]+', '', 'g') AS location
    FROM entrance e
    JOIN street s ON e.esid = s.esid
    WHERE e.egid IN (
        SELECT egid FROM building
        WHERE status IS NOT NULL AND status NOT IN ('unusable', 'demolished', 'unrealised')
    )
)
SELECT egaid, locality, location, replace(location, '%', '') = '' AS matches_any_town,
       (strpos(location, '_') + strpos(location, '%')) > 0 AS has_wildcard,
       strpos(location, '\') > 0 AS has_backslash
FROM reg
WHERE location = '' OR strpos(location, '_') > 0 OR strpos(location, '%') > 0 OR strpos(location, '\') > 0
