-- Pending subscriptions with no relaxed candidate, beside the register entrances they would
-- meet if house numbers were compared with all whitespace removed.
WITH
sub AS (
    SELECT id, state, contact,
           CASE WHEN json_valid(contact) AND json_type(contact) = 'OBJECT' THEN contact END AS obj
    FROM subscription
),
keys AS (
    SELECT id, obj ->> '$.streetNumber' AS typed_number,
           regexp_replace(trim(lower(obj ->> '$.street'), ' '), '[ \t\n\r\f\v.-]+', '', 'g') AS street_name,
           trim(lower(obj ->> '$.streetNumber'), ' ') AS house_number,
           left(obj ->> '$.zip', 4) AS postal_code,
           NOT EXISTS (SELECT 1 FROM link l WHERE l.subscription_id = sub.id) AS pending
    FROM sub
),
reg AS (
    SELECT e.egaid, e.house_number AS register_number,
           regexp_replace(trim(lower(s.name), ' '), '[ \t\n\r\f\v.-]+', '', 'g') AS street_name,
           regexp_replace(trim(lower(s.abbreviation), ' '), '[ \t\n\r\f\v.-]+', '', 'g') AS street_abbreviation,
           trim(lower(e.house_number), ' ') AS house_number,
           CAST(e.postal_code AS VARCHAR) AS postal_code
    FROM entrance e
    JOIN street s ON e.esid = s.esid
    WHERE e.egid IN (
        SELECT egid FROM building
        WHERE status IS NOT NULL AND status NOT IN ('unusable', 'demolished', 'unrealised')
    )
),
lonely AS (
    SELECT k.*
    FROM keys k
    WHERE k.pending
      AND k.street_name IS NOT NULL AND k.house_number IS NOT NULL AND k.postal_code IS NOT NULL
      AND NOT EXISTS (
          SELECT 1 FROM reg r
          WHERE k.postal_code = r.postal_code
            AND k.house_number = r.house_number
            AND (k.street_name = r.street_name OR k.street_name = r.street_abbreviation)
      )
)
SELECT DISTINCT k.id AS subscription_id, r.egaid, k.typed_number, r.register_number
FROM lonely k
JOIN reg r
  ON k.postal_code = r.postal_code
 AND regexp_replace(k.house_number, '[ \t\n\r\f\v]+', '', 'g') = regexp_replace(r.house_number, '[ \t\n\r\f\v]+', '', 'g')
 AND (k.street_name = r.street_name OR k.street_name = r.street_abbreviation)
