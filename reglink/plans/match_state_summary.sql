-- Subscriptions per raw state and match state.
SELECT s.state,
       CASE WHEN l.subscription_id IS NULL THEN 'pending' WHEN l.egaid IS NULL THEN 'failed' ELSE 'matched' END
           AS match_state,
       count(*) AS subscriptions
FROM subscription s LEFT JOIN link l ON l.subscription_id = s.id
GROUP BY ALL
