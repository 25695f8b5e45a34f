-- Per day of arrival: changes, copies, changes that a newer one overtook, and the longest delay.
WITH distinct_changes AS (
    SELECT id, state, contact, changed_at, received_at, count(*) AS deliveries
    FROM subscription_change
    GROUP BY ALL
)
SELECT CAST(c.received_at AT TIME ZONE 'UTC' AS DATE) AS day,
       count(*) AS changes,
       CAST(sum(deliveries - 1) AS BIGINT) AS copies,
       count(*) FILTER (WHERE EXISTS (
           SELECT 1 FROM distinct_changes o
           WHERE o.id = c.id AND o.changed_at > c.changed_at AND o.received_at < c.received_at
       )) AS overtaken,
       CAST(max(floor((epoch_us(c.received_at) - epoch_us(c.changed_at)) / 1000000)) AS BIGINT) AS longest_delay
FROM distinct_changes c
GROUP BY 1
