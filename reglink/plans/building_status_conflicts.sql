-- Building ids listed more than once, with their distinct statuses.
SELECT egid, count(*) AS row_count,
       coalesce(list_sort(list(DISTINCT status) FILTER (WHERE status IS NOT NULL)), []) AS statuses,
       bool_or(status IS NULL) AS has_null_status,
       coalesce(bool_or(status IS NOT NULL AND status NOT IN ('unusable', 'demolished', 'unrealised')), false)
           AS usable
FROM building
GROUP BY egid
HAVING count(*) >= 2
