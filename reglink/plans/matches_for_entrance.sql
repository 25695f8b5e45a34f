-- Link rows of the entrance held by the most link rows (smallest id on a tie).
WITH p AS (
    SELECT egaid FROM link WHERE egaid IS NOT NULL
    GROUP BY egaid ORDER BY count(*) DESC, egaid LIMIT 1
)
SELECT l.subscription_id, l.egaid, l.updated_at FROM link l JOIN p ON l.egaid = p.egaid
