-- Attachment keys received more than once.
SELECT mail_uid, attachment_id, count(*) AS copies, count(DISTINCT payload) AS payloads,
       count(DISTINCT filename) AS filenames, max(octet_length(payload)) AS max_bytes
FROM attachment
GROUP BY mail_uid, attachment_id
HAVING count(*) >= 2
