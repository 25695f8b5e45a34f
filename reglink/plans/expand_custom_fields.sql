-- The six circuit custom fields as typed columns.
WITH c AS (
    SELECT id,
           CASE WHEN json_valid(custom_field_data) AND json_type(custom_field_data) = 'OBJECT'
                THEN custom_field_data END AS obj
    FROM circuit
)
SELECT id,
       TRY_CAST(round(TRY_CAST(obj ->> '$.circ_org_mrc' AS DECIMAL(38, 10)), 2) AS DECIMAL(18, 2)) AS circ_org_mrc,
       TRY_CAST(round(TRY_CAST(obj ->> '$.circ_org_otc' AS DECIMAL(38, 10)), 2) AS DECIMAL(18, 2)) AS circ_org_otc,
       CASE WHEN regexp_full_match(obj ->> '$.circ_org_effective_rfs', '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(obj ->> '$.circ_org_effective_rfs', '%Y-%m-%d') AS DATE) END AS circ_org_effective_rfs,
       CASE WHEN regexp_full_match(obj ->> '$.circ_org_potential_rfs', '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(obj ->> '$.circ_org_potential_rfs', '%Y-%m-%d') AS DATE) END AS circ_org_potential_rfs,
       CASE WHEN regexp_full_match(obj ->> '$.circuit_contract_expiry', '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(obj ->> '$.circuit_contract_expiry', '%Y-%m-%d') AS DATE) END AS circuit_contract_expiry,
       CASE WHEN regexp_full_match(obj ->> '$.circuit_contract_expiring_date', '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(obj ->> '$.circuit_contract_expiring_date', '%Y-%m-%d') AS DATE) END
           AS circuit_contract_expiring_date
FROM c
