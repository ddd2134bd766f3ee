WITH changed AS (
    SELECT entity_id FROM change_log
    WHERE entity_table = 'contact' AND modified_at > TIMESTAMPTZ '2024-01-28 00:00:00+00'
), primary_email AS (
    SELECT * FROM emails WHERE email_id IN (SELECT min(email_id) FROM emails WHERE is_primary GROUP BY contact_id)
), primary_phone AS (
    SELECT * FROM phones WHERE phone_id IN (SELECT min(phone_id) FROM phones WHERE is_primary GROUP BY contact_id)
), queued AS (
    SELECT false AS is_new, queue_id, contact_id, remote_id, first_name, last_name, email, phone, phone_ext, is_deleted
    FROM sync_queue
    UNION ALL
    SELECT true, 0, contact_id, remote_id, first_name, last_name, email, phone, phone_ext, is_deleted
    FROM contacts
    LEFT JOIN id_map USING (contact_id)
    LEFT JOIN primary_email USING (contact_id)
    LEFT JOIN primary_phone USING (contact_id)
    WHERE contact_type = 'Individual' AND contact_id IN (FROM changed)
)
SELECT contact_id,
       CASE WHEN remote_id NOT IN ('', '0') THEN if(is_deleted, 'delete', 'update')
            ELSE if(is_deleted, 'noop', 'create') END AS action,
       coalesce(remote_id, '') IN ('', '0') OR remote_id IN (SELECT remote_id FROM directory_entries) AS ok,
       count(*) OVER (PARTITION BY contact_id) AS rows_queued,
       nullif(nullif(remote_id, ''), '0') AS remote_id,
       nullif(nullif(first_name, ''), '0') AS first_name,
       nullif(nullif(last_name, ''), '0') AS last_name,
       nullif(nullif(email, ''), '0') AS email,
       nullif(nullif(phone, ''), '0') || coalesce(' x' || nullif(nullif(phone_ext, ''), '0'), '') AS phone_text
FROM queued
QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY is_new DESC, queue_id DESC) = 1
