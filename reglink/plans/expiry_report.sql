-- Expiring contracts with provider, type and A-side termination.
WITH c AS (
    SELECT *,
           CASE WHEN json_valid(custom_field_data) AND json_type(custom_field_data) = 'OBJECT'
                THEN custom_field_data ->> '$.circuit_contract_expiry' END AS x
    FROM circuit
),
d AS (
    SELECT CASE WHEN regexp_full_match(x, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(x, '%Y-%m-%d') AS DATE) END
               AS circuit_contract_expiry, *
    FROM c
)
SELECT d.cid, d.circuit_contract_expiry, p.name AS provider, t.name AS type, d.status,
       term.id, term.term_side, term.site, term.port_speed, term.xconnect_id, term.label
FROM d
JOIN provider p ON d.provider_id = p.id
JOIN circuit_type t ON d.type_id = t.id
LEFT JOIN termination term ON d.termination_a_id = term.id
WHERE d.circuit_contract_expiry <= DATE '2025-07-07'
