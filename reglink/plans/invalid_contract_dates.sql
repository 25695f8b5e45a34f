-- Circuits whose expiry text is present but not a strict real date.
WITH c AS (
    SELECT id, cid,
           CASE WHEN json_valid(custom_field_data) AND json_type(custom_field_data) = 'OBJECT'
                THEN custom_field_data ->> '$.circuit_contract_expiry' END AS x
    FROM circuit
)
SELECT id, cid, x AS raw_value
FROM c
WHERE x IS NOT NULL
  AND (NOT regexp_full_match(x, '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR try_strptime(x, '%Y-%m-%d') IS NULL)
