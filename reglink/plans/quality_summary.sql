-- Data-quality counts, one row per metric.
WITH s AS (
    SELECT s.id, s.contact, l.subscription_id AS linked, l.egaid
    FROM subscription s LEFT JOIN link l ON l.subscription_id = s.id
),
dup AS (
    SELECT e.house_number, s.name, e.postal_code
    FROM entrance e JOIN street s ON e.esid = s.esid
    WHERE e.is_official
    GROUP BY e.house_number, s.name, e.postal_code, e.is_official
    HAVING count(*) > 1
),
rec_groups AS (
    SELECT e.house_number, e.locality, s.name, e.postal_code
    FROM entrance e JOIN street s ON e.esid = s.esid
    GROUP BY e.house_number, e.locality, s.name, e.postal_code
    HAVING count(*) > 1
),
recs AS (
    SELECT e.egaid
    FROM entrance e JOIN street s ON e.esid = s.esid
    JOIN rec_groups g ON e.house_number = g.house_number AND e.locality = g.locality
                     AND s.name = g.name AND e.postal_code = g.postal_code
),
c AS (
    SELECT CASE WHEN json_valid(custom_field_data) AND json_type(custom_field_data) = 'OBJECT'
                THEN custom_field_data ->> '$.circuit_contract_expiry' END AS x
    FROM circuit
)
SELECT 'subscriptions' AS metric, count(*) AS value FROM s
UNION ALL SELECT 'pending', count(*) FILTER (WHERE linked IS NULL) FROM s
UNION ALL SELECT 'failed', count(*) FILTER (WHERE linked IS NOT NULL AND egaid IS NULL) FROM s
UNION ALL SELECT 'matched', count(*) FILTER (WHERE egaid IS NOT NULL) FROM s
UNION ALL SELECT 'malformed_contacts',
    count(*) FILTER (WHERE contact IS NOT NULL AND NOT CASE WHEN json_valid(contact) THEN json_type(contact) = 'OBJECT' ELSE false END)
    FROM s
UNION ALL SELECT 'official_duplicate_groups', count(*) FROM dup
UNION ALL SELECT 'duplicate_records', count(*) FROM recs
UNION ALL SELECT 'invalid_contract_dates',
    count(*) FILTER (WHERE x IS NOT NULL
                       AND (NOT regexp_full_match(x, '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR try_strptime(x, '%Y-%m-%d') IS NULL))
    FROM c
UNION ALL SELECT 'dangling_links', count(*) FROM link
    WHERE egaid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM entrance e WHERE e.egaid = link.egaid)
