WITH changed AS (
    SELECT entity_id FROM change_log
    WHERE entity_table = 'contact' AND modified_at > TIMESTAMPTZ '2024-01-28 00:00:00+00'
), members AS (
    SELECT contact_id FROM group_members WHERE group_id IN (1, 2)
), primary_email AS (
    SELECT * FROM emails WHERE email_id IN (SELECT min(email_id) FROM emails WHERE is_primary GROUP BY contact_id)
), queued AS (
    SELECT 'backlog' AS origin, queue_id, contact_id, remote_id, last_name, email, is_deleted
    FROM sync_queue
    UNION ALL
    SELECT 'member', 0, contact_id, remote_id, last_name, email, is_deleted
    FROM contacts
    LEFT JOIN id_map USING (contact_id)
    LEFT JOIN primary_email USING (contact_id)
    WHERE contact_type = 'Individual' AND contact_id IN (FROM members)
      AND (contact_id IN (FROM changed) OR is_deleted = (remote_id IS NOT NULL))
    UNION ALL
    SELECT 'leaver', 0, contact_id, remote_id, NULL, NULL, true
    FROM id_map
    WHERE remote_id IS NOT NULL AND contact_id NOT IN (FROM members)
)
SELECT contact_id, origin,
       CASE WHEN remote_id NOT IN ('', '0') THEN if(is_deleted, 'delete', 'update')
            ELSE if(is_deleted, 'noop', 'create') END AS action,
       coalesce(remote_id, '') IN ('', '0') OR remote_id IN (SELECT remote_id FROM directory_entries) AS ok,
       count(*) OVER (PARTITION BY contact_id) AS rows_queued,
       nullif(nullif(remote_id, ''), '0') AS remote_id,
       nullif(nullif(last_name, ''), '0') AS last_name,
       nullif(nullif(email, ''), '0') AS email
FROM queued
QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY origin = 'backlog', queue_id DESC) = 1
