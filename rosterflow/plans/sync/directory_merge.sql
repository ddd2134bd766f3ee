WITH last_rows AS (
    SELECT queue_id, contact_id, is_deleted, nullif(nullif(remote_id, ''), '0') AS remote_id,
           'https://crm.example.org/contact/view?reset=1&cid=' || contact_id AS profile_url,
           nullif(nullif(first_name, ''), '0') AS given_name,
           nullif(nullif(last_name, ''), '0') AS family_name,
           nullif(nullif(organization, ''), '0') AS org_name,
           nullif(nullif(job_title, ''), '0') AS org_title,
           nullif(nullif(email, ''), '0') AS email,
           nullif(nullif(phone, ''), '0') || coalesce(' x' || nullif(nullif(phone_ext, ''), '0'), '') AS phone_text
    FROM sync_queue
    QUALIFY queue_id = max(queue_id) OVER (PARTITION BY contact_id)
), acting AS (
    SELECT * FROM last_rows
    WHERE remote_id IN (SELECT remote_id FROM directory_entries)
    QUALIFY queue_id = max(queue_id) OVER (PARTITION BY remote_id)
)
SELECT contact_id::VARCHAR AS entry_key, 'created' AS change, * EXCLUDE (queue_id, contact_id, is_deleted, remote_id)
FROM last_rows WHERE remote_id IS NULL AND NOT is_deleted
UNION ALL
SELECT remote_id, 'replaced', * EXCLUDE (queue_id, contact_id, is_deleted, remote_id)
FROM acting WHERE NOT is_deleted
UNION ALL
SELECT remote_id, 'kept', profile_url, name.given, name.family, organization.name, organization.title,
       email.address, phone.text
FROM directory_entries WHERE remote_id NOT IN (SELECT remote_id FROM acting)
