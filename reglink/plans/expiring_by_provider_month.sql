-- Expiring contracts per provider and expiry month.
WITH c AS (
    SELECT provider_id,
           CASE WHEN json_valid(custom_field_data) AND json_type(custom_field_data) = 'OBJECT'
                THEN custom_field_data ->> '$.circuit_contract_expiry' END AS x
    FROM circuit
),
d AS (
    SELECT provider_id,
           CASE WHEN regexp_full_match(x, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(x, '%Y-%m-%d') AS DATE) END
               AS expiry
    FROM c
)
SELECT d.provider_id, p.name AS provider, CAST(date_trunc('month', d.expiry) AS DATE) AS expiry_month,
       count(*) AS contracts
FROM d LEFT JOIN provider p ON p.id = d.provider_id
WHERE d.expiry <= DATE '2025-07-07'
GROUP BY ALL
