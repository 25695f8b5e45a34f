-- Subscriptions merged with the latest change per id.
WITH latest AS (
    SELECT id, state, contact, changed_at
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY id
            ORDER BY changed_at DESC, received_at DESC, state DESC NULLS LAST, contact DESC NULLS LAST) AS rn
        FROM subscription_change
    )
    WHERE rn = 1
)
SELECT coalesce(s.id, c.id) AS id,
       CASE WHEN c.id IS NOT NULL AND (s.id IS NULL OR c.changed_at > s.updated_at) THEN c.state ELSE s.state END AS state,
       CASE WHEN c.id IS NOT NULL AND (s.id IS NULL OR c.changed_at > s.updated_at) THEN c.contact ELSE s.contact END
           AS contact,
       CASE WHEN c.id IS NOT NULL AND (s.id IS NULL OR c.changed_at > s.updated_at) THEN c.changed_at ELSE s.updated_at END
           AS updated_at
FROM subscription s FULL OUTER JOIN latest c ON s.id = c.id
