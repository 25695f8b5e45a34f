-- Every link row with its entrance's columns.
SELECT l.subscription_id, l.egaid, l.updated_at, e.egaid AS entrance_egaid, e.egid, e.esid,
       e.house_number, e.postal_code, e.locality, e.is_official
FROM link l LEFT JOIN entrance e ON l.egaid = e.egaid
