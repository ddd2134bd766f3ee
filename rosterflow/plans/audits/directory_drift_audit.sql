WITH mapped AS (
    SELECT * FROM id_map WHERE remote_id NOT IN ('', '0')
), primary_email AS (
    SELECT * FROM emails WHERE email_id IN (SELECT min(email_id) FROM emails WHERE is_primary GROUP BY contact_id)
), primary_phone AS (
    SELECT * FROM phones WHERE phone_id IN (SELECT min(phone_id) FROM phones WHERE is_primary GROUP BY contact_id)
), expected AS (
    SELECT contact_id, remote_id,
           nullif(nullif(first_name, ''), '0') AS given,
           nullif(nullif(last_name, ''), '0') AS family,
           nullif(nullif(organization, ''), '0') AS org,
           nullif(nullif(job_title, ''), '0') AS title,
           nullif(nullif(email, ''), '0') AS email,
           nullif(nullif(phone, ''), '0') || coalesce(' x' || nullif(nullif(phone_ext, ''), '0'), '') AS phone
    FROM contacts
    LEFT JOIN mapped USING (contact_id)
    LEFT JOIN primary_email USING (contact_id)
    LEFT JOIN primary_phone USING (contact_id)
    WHERE contact_type = 'Individual' AND NOT is_deleted
), compared AS (
    SELECT contact_id, e.remote_id, d.remote_id IS NOT NULL AS found,
           nullif(concat_ws(',',
               if(e.given IS DISTINCT FROM d.name.given, 'given', NULL),
               if(e.family IS DISTINCT FROM d.name.family, 'family', NULL),
               if(e.org IS DISTINCT FROM d.organization.name, 'org', NULL),
               if(e.title IS DISTINCT FROM d.organization.title, 'title', NULL),
               if(e.email IS DISTINCT FROM d.email.address, 'email', NULL),
               if(e.phone IS DISTINCT FROM d.phone.text, 'phone', NULL)
           ), '') AS fields
    FROM expected e LEFT JOIN directory_entries d ON e.remote_id = d.remote_id
)
SELECT contact_id, remote_id,
       CASE WHEN remote_id IS NULL THEN 'unmapped' WHEN NOT found THEN 'missing'
            WHEN fields IS NULL THEN 'in_sync' ELSE 'stale' END AS status,
       if(found, fields, NULL) AS differing
FROM compared
