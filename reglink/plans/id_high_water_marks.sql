-- Largest value of each id column.
SELECT 'street' AS table_name, 'esid' AS column_name, max(esid) AS last_value FROM street
UNION ALL SELECT 'building', 'egid', max(egid) FROM building
UNION ALL SELECT 'entrance', 'egaid', max(egaid) FROM entrance
UNION ALL SELECT 'subscription', 'id', max(id) FROM subscription
UNION ALL SELECT 'circuit', 'id', max(id) FROM circuit
UNION ALL SELECT 'termination', 'id', max(id) FROM termination
UNION ALL SELECT 'provider', 'id', max(id) FROM provider
UNION ALL SELECT 'circuit_type', 'id', max(id) FROM circuit_type
UNION ALL SELECT 'app_user', 'id', max(id) FROM app_user
