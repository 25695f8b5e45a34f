-- Why each running subscription without a usable link has none.
WITH
sub AS (
    SELECT id, state, contact,
           CASE WHEN json_valid(contact) AND json_type(contact) = 'OBJECT' THEN contact END AS obj
    FROM subscription
),
keys AS (
    SELECT id, state, contact, obj, obj ->> '$.city' AS raw_city,
           regexp_replace(trim(lower(obj ->> '$.street'), ' '), '[ \t\n\r\f\v.-]+', '', 'g') AS street_name,
           regexp_replace(trim(lower(obj ->> '$.city'), ' '), '[ \t\n\r\f\v.-]+', '', 'g') AS locality,
           trim(lower(obj ->> '$.streetNumber'), ' ') AS house_number,
           left(obj ->> '$.zip', 4) AS postal_code,
           NOT EXISTS (SELECT 1 FROM link l WHERE l.subscription_id = sub.id) AS pending
    FROM sub
),
reg AS (
    SELECT e.egaid, e.locality AS raw_locality,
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
),
all_pairs AS (
    SELECT DISTINCT k.id AS subscription_id, r.egaid
    FROM keys k
    JOIN reg r
      ON k.postal_code = r.postal_code
     AND k.house_number = r.house_number
     AND (k.street_name = r.street_name OR k.street_name = r.street_abbreviation)
),
strict AS (
    SELECT k.id AS subscription_id, min(r.egaid) AS egaid
    FROM keys k
    LEFT JOIN reg r
      ON k.postal_code = r.postal_code
     AND k.house_number = r.house_number
     AND (k.street_name = r.street_name OR k.street_name = r.street_abbreviation)
     AND k.locality LIKE regexp_replace('%' || r.location || '%', '(\\[\\%_])|\\(.)', '\1\2', 'g') ESCAPE '\'
    GROUP BY k.id
),
unresolved AS (
    SELECT k.*
    FROM keys k
    LEFT JOIN link l ON l.subscription_id = k.id
    WHERE k.state = 'RUNNING' AND l.egaid IS NULL
),
counted AS (
    SELECT subscription_id, count(*) AS n FROM all_pairs GROUP BY subscription_id
)
SELECT u.id AS subscription_id,
       CASE
           WHEN u.contact IS NULL THEN 'no_contact'
           WHEN u.obj IS NULL THEN 'malformed_contact'
           WHEN (u.obj ->> '$.street') IS NULL OR (u.obj ->> '$.streetNumber') IS NULL
                OR (u.obj ->> '$.zip') IS NULL THEN 'missing_field'
           WHEN coalesce(c.n, 0) = 0 THEN 'no_candidate'
           WHEN s.egaid IS NULL THEN 'city_mismatch'
           ELSE 'matchable'
       END AS reason,
       coalesce(c.n, 0) AS candidates
FROM unresolved u
LEFT JOIN counted c ON c.subscription_id = u.id
LEFT JOIN strict s ON s.subscription_id = u.id
