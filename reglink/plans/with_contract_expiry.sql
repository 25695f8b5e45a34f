-- Circuits behind their strictly parsed contract expiry (invalid text read as NULL).
WITH c AS (
    SELECT *,
           CASE WHEN json_valid(custom_field_data) AND json_type(custom_field_data) = 'OBJECT'
                THEN custom_field_data ->> '$.circuit_contract_expiry' END AS x
    FROM circuit
)
SELECT CASE WHEN regexp_full_match(x, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(x, '%Y-%m-%d') AS DATE) END
           AS circuit_contract_expiry,
       id, cid, status, provider_id, type_id, termination_a_id, custom_field_data
FROM c
