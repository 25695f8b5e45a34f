-- Circuits of one provider and site whose terms share a day with another one's.
WITH c AS (
    SELECT id, provider_id, termination_a_id,
           CASE WHEN json_valid(custom_field_data) AND json_type(custom_field_data) = 'OBJECT'
                THEN custom_field_data END AS obj
    FROM circuit
),
dated AS (
    SELECT c.id, provider_id, site,
           CASE WHEN regexp_full_match(obj ->> '$.circ_org_effective_rfs', '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(obj ->> '$.circ_org_effective_rfs', '%Y-%m-%d') AS DATE) END AS first_day,
           CASE WHEN regexp_full_match(obj ->> '$.circuit_contract_expiry', '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(obj ->> '$.circuit_contract_expiry', '%Y-%m-%d') AS DATE) END AS last_day
    FROM c JOIN termination t ON t.id = c.termination_a_id
),
pairs AS (
    SELECT a.id, a.provider_id, a.site, b.id AS other_id,
           least(a.last_day, b.last_day) - greatest(a.first_day, b.first_day) + 1 AS shared_days
    FROM dated a
    JOIN dated b ON a.provider_id = b.provider_id AND a.site = b.site AND a.id <> b.id
    WHERE a.first_day <= a.last_day AND b.first_day <= b.last_day
      AND a.first_day <= b.last_day AND b.first_day <= a.last_day
)
SELECT id, provider_id, site, count(*) OVER (PARTITION BY id) AS overlaps, other_id, shared_days
FROM pairs
QUALIFY row_number() OVER (PARTITION BY id ORDER BY shared_days DESC, other_id) = 1
