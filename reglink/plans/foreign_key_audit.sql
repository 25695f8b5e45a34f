-- Orphan child rows per declared reference.
SELECT 'entrance_building' AS constraint_name, 'entrance' AS table_name, 'egid' AS column_name,
       'building' AS foreign_table_name, 'egid' AS foreign_column_name,
       count(*) FILTER (WHERE egid IS NOT NULL AND egid NOT IN (SELECT egid FROM building WHERE egid IS NOT NULL)) AS orphan_rows
FROM entrance
UNION ALL
SELECT 'entrance_street', 'entrance', 'esid', 'street', 'esid',
       count(*) FILTER (WHERE esid IS NOT NULL AND esid NOT IN (SELECT esid FROM street WHERE esid IS NOT NULL))
FROM entrance
UNION ALL
SELECT 'link_entrance', 'link', 'egaid', 'entrance', 'egaid',
       count(*) FILTER (WHERE egaid IS NOT NULL AND egaid NOT IN (SELECT egaid FROM entrance WHERE egaid IS NOT NULL))
FROM link
UNION ALL
SELECT 'link_subscription', 'link', 'subscription_id', 'subscription', 'id',
       count(*) FILTER (WHERE subscription_id IS NOT NULL AND subscription_id NOT IN (SELECT id FROM subscription WHERE id IS NOT NULL))
FROM link
UNION ALL
SELECT 'circuit_provider', 'circuit', 'provider_id', 'provider', 'id',
       count(*) FILTER (WHERE provider_id IS NOT NULL AND provider_id NOT IN (SELECT id FROM provider WHERE id IS NOT NULL))
FROM circuit
UNION ALL
SELECT 'circuit_circuit_type', 'circuit', 'type_id', 'circuit_type', 'id',
       count(*) FILTER (WHERE type_id IS NOT NULL AND type_id NOT IN (SELECT id FROM circuit_type WHERE id IS NOT NULL))
FROM circuit
UNION ALL
SELECT 'circuit_termination', 'circuit', 'termination_a_id', 'termination', 'id',
       count(*) FILTER (WHERE termination_a_id IS NOT NULL AND termination_a_id NOT IN (SELECT id FROM termination WHERE id IS NOT NULL))
FROM circuit
