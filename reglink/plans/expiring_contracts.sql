-- Circuits whose contract ends on or before 2025-03-22 plus 3.5 months (2025-07-07).
WITH c AS (
    SELECT *,
           CASE WHEN json_valid(custom_field_data) AND json_type(custom_field_data) = 'OBJECT'
                THEN custom_field_data ->> '$.circuit_contract_expiry' END AS x
    FROM circuit
),
d AS (
    SELECT CASE WHEN regexp_full_match(x, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(x, '%Y-%m-%d') AS DATE) END
               AS circuit_contract_expiry,
           id, cid, status, provider_id, type_id, termination_a_id, custom_field_data
    FROM c
)
SELECT * FROM d WHERE circuit_contract_expiry <= DATE '2025-07-07'
