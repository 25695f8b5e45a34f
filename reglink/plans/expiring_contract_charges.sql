-- Monthly charges at stake in expiring contracts per provider.
WITH c AS (
    SELECT provider_id,
           CASE WHEN json_valid(custom_field_data) AND json_type(custom_field_data) = 'OBJECT'
                THEN custom_field_data END AS obj
    FROM circuit
),
d AS (
    SELECT provider_id,
           CASE WHEN regexp_full_match(obj ->> '$.circuit_contract_expiry', '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(obj ->> '$.circuit_contract_expiry', '%Y-%m-%d') AS DATE) END AS expiry,
           CASE WHEN json_type(obj, '$.circ_org_mrc') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                THEN TRY_CAST(round(TRY_CAST(obj ->> '$.circ_org_mrc' AS DECIMAL(38, 10)), 2) AS DECIMAL(18, 2))
           END AS mrc
    FROM c
)
SELECT d.provider_id, p.name AS provider, count(*) AS contracts, count(d.mrc) AS priced,
       CAST(sum(d.mrc) AS DECIMAL(18, 2)) AS monthly_total
FROM d LEFT JOIN provider p ON p.id = d.provider_id
WHERE d.expiry <= DATE '2025-07-07'
GROUP BY d.provider_id, p.name
