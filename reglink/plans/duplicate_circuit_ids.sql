-- Provider circuit numbers held by several circuit records.
SELECT cid, count(*) AS records, count(DISTINCT provider_id) AS providers, min(id) AS min_id, max(id) AS max_id
FROM circuit
GROUP BY cid
HAVING count(*) >= 2
