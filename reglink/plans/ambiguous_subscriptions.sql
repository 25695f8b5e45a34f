-- Pending subscriptions with two or more relaxed candidates.
WITH
sub AS (
    SELECT id, state, contact,
           CASE WHEN json_valid(contact) AND json_type(contact) = 'OBJECT' THEN contact END AS obj
    FROM subscription
),
keys AS (
    SELECT id, state, contact, obj ->> '$.city' AS raw_city,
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
pairs AS (
    SELECT DISTINCT k.id AS subscription_id, r.egaid
    FROM keys k
    JOIN reg r
      ON k.postal_code = r.postal_code
     AND k.house_number = r.house_number
     AND (k.street_name = r.street_name OR k.street_name = r.street_abbreviation)
    WHERE k.pending
)
SELECT subscription_id, count(*) AS candidates, min(egaid) AS min_egaid, max(egaid) AS max_egaid
FROM pairs GROUP BY subscription_id HAVING count(*) >= 2
