-- Monthly recurring charges of active circuits per provider.
WITH c AS (
    SELECT provider_id,
           CASE WHEN json_valid(custom_field_data) AND json_type(custom_field_data) = 'OBJECT'
                     AND json_type(custom_field_data, '$.circ_org_mrc') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                THEN TRY_CAST(round(TRY_CAST(custom_field_data ->> '$.circ_org_mrc' AS DECIMAL(38, 10)), 2)
                              AS DECIMAL(18, 2)) END AS mrc
    FROM circuit
    WHERE status = 'active'
)
SELECT c.provider_id, p.name, count(*) AS circuits, count(c.mrc) AS priced,
       CAST(sum(c.mrc) AS DECIMAL(18, 2)) AS monthly_total
FROM c LEFT JOIN provider p ON p.id = c.provider_id
GROUP BY c.provider_id, p.name
