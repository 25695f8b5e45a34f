-- Building ids with at least one usable status row.
SELECT DISTINCT egid
FROM building
WHERE status IS NOT NULL AND status NOT IN ('unusable', 'demolished', 'unrealised')
