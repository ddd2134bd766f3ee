WITH requests AS (
    SELECT *, CASE WHEN remote_id NOT IN ('', '0') THEN if(is_deleted, 'DELETE', 'PUT')
                   WHEN NOT is_deleted THEN 'POST' END AS method
    FROM sync_queue
)
SELECT queue_id, contact_id, method,
       'https://directory.example.net/feeds/contacts/example.org/'
           || CASE method WHEN 'POST' THEN 'full' WHEN 'PUT' THEN 'full/' || remote_id ELSE 'base/' || remote_id END
           || '?xoauth_requestor_id=admin%40example.org' AS url,
       row_number() OVER (PARTITION BY contact_id ORDER BY queue_id) AS send_no
FROM requests
WHERE method IS NOT NULL
