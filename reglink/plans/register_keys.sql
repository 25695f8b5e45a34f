-- Match keys of entrances of usable buildings on an existing street.
SELECT e.egaid,
       regexp_replace(trim(lower(s.name), ' '), '[ \t\n\r\f\v.-]+', '', 'g') AS street_name,
       regexp_replace(trim(lower(s.abbreviation), ' '), '[ \t\n\r\f\v.-]+', '', 'g') AS street_abbreviation,
       regexp_replace(trim(lower(e.locality), ' '), '[ \t\n\r\f\v.-]+', '', 'g') AS location,
       trim(lower(e.house_number), ' ') AS house_number,
       CAST(e.postal_code AS VARCHAR) AS postal_code,
       e.is_official
FROM entrance e
JOIN street s ON e.esid = s.esid
WHERE e.egid IN (
    SELECT egid FROM building
    WHERE status IS NOT NULL AND status NOT IN ('unusable', 'demolished', 'unrealised')
)
