-- Running subscriptions per month and postal code, by comparing every month's end with the one before.
WITH version AS (
    SELECT id, updated_at AS dated, true AS stored, NULL::TIMESTAMP AS received_at, state, contact FROM subscription
    UNION ALL
    SELECT id, changed_at, false, received_at, state, contact FROM subscription_change
),
last_of_month AS (
    SELECT id, date_trunc('month', dated)::DATE AS month, state,
           CASE WHEN json_valid(contact) AND json_type(contact) = 'OBJECT' THEN contact END AS obj
    FROM version
    WHERE dated IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id, date_trunc('month', dated)
        ORDER BY dated DESC, stored DESC, received_at DESC NULLS LAST, state DESC NULLS LAST, contact DESC NULLS LAST) = 1
),
area AS (
    SELECT id, month, coalesce(state = 'RUNNING', false) AS runs, coalesce(left(obj ->> '$.zip', 4), '(none)') AS zip
    FROM last_of_month
),
step AS (
    SELECT *, coalesce(lag(runs) OVER w, false) AS ran, lag(zip) OVER w AS old_zip
    FROM area WINDOW w AS (PARTITION BY id ORDER BY month)
),
count_of AS (
    SELECT month, zip, (NOT ran)::INT AS started, 0 AS ended, ran::INT AS moved_in, 0 AS moved_out
    FROM step WHERE runs AND NOT (ran AND zip = old_zip)
    UNION ALL
    SELECT month, old_zip, 0, (NOT runs)::INT, 0, runs::INT FROM step WHERE ran AND NOT (runs AND zip = old_zip)
),
total AS (
    SELECT month, zip, sum(started)::BIGINT AS started, sum(ended)::BIGINT AS ended,
           sum(moved_in)::BIGINT AS moved_in, sum(moved_out)::BIGINT AS moved_out
    FROM count_of GROUP BY month, zip
)
SELECT month, nullif(zip, '(none)') AS postal_code,
       (sum(started + moved_in - ended - moved_out) OVER (PARTITION BY zip ORDER BY month))::BIGINT AS running,
       started, ended, moved_in, moved_out
FROM total
