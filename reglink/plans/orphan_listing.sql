-- Each child row breaking a declared reference.
SELECT 'entrance_building' AS constraint_name, egaid AS row_id, egid AS orphan_value
FROM entrance WHERE egid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM building p WHERE p.egid = entrance.egid)
UNION ALL
SELECT 'entrance_street', egaid, esid
FROM entrance WHERE esid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM street p WHERE p.esid = entrance.esid)
UNION ALL
SELECT 'link_entrance', subscription_id, egaid
FROM link WHERE egaid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM entrance p WHERE p.egaid = link.egaid)
UNION ALL
SELECT 'link_subscription', subscription_id, subscription_id
FROM link WHERE NOT EXISTS (SELECT 1 FROM subscription p WHERE p.id = link.subscription_id)
UNION ALL
SELECT 'circuit_provider', id, provider_id
FROM circuit WHERE provider_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM provider p WHERE p.id = circuit.provider_id)
UNION ALL
SELECT 'circuit_circuit_type', id, type_id
FROM circuit WHERE type_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM circuit_type p WHERE p.id = circuit.type_id)
UNION ALL
SELECT 'circuit_termination', id, termination_a_id
FROM circuit WHERE termination_a_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM termination p WHERE p.id = circuit.termination_a_id)
