WITH people AS (
    SELECT *, 'https://crm.example.org/contact/view?reset=1&cid=' || contact_id AS link
    FROM contacts WHERE contact_type = 'Individual' AND NOT is_deleted
), booked AS (
    SELECT min(contact_id) AS contact_id, remote_id
    FROM id_map SEMI JOIN directory_entries USING (remote_id)
    WHERE remote_id NOT IN ('', '0')
    GROUP BY remote_id
), unbooked AS (
    SELECT remote_id, try_cast(
               regexp_extract(profile_url, '^https://crm\.example\.org/contact/view\?reset=1&cid=([0-9]{1,18})$', 1)
               AS BIGINT
           ) AS contact_id
    FROM directory_entries ANTI JOIN booked USING (remote_id)
    WHERE remote_id NOT IN ('', '0')
), mapped AS (
    SELECT contact_id, remote_id, false AS is_adopted FROM booked
    UNION ALL
    SELECT contact_id, min(remote_id), true
    FROM unbooked SEMI JOIN people USING (contact_id) ANTI JOIN booked USING (contact_id)
    GROUP BY contact_id
), primary_email AS (
    SELECT contact_id, email, CASE location_id WHEN 1 THEN 'home' WHEN 2 THEN 'work' ELSE 'other' END AS email_label
    FROM emails
    WHERE email_id IN (SELECT min(email_id) FROM emails WHERE is_primary GROUP BY contact_id) AND email NOT IN ('', '0')
), primary_phone AS (
    SELECT contact_id, phone || coalesce(' x' || nullif(nullif(phone_ext, ''), '0'), '') AS phone,
           CASE WHEN location_id = 1 THEN 'home' WHEN location_id IN (2, 3, 5) THEN 'work' END AS place,
           coalesce(CASE type_id WHEN 1 THEN place WHEN 2 THEN 'mobile' WHEN 3 THEN concat_ws('_', place, 'fax')
                                 WHEN 4 THEN 'pager' END, 'other') AS phone_label
    FROM phones
    WHERE phone_id IN (SELECT min(phone_id) FROM phones WHERE is_primary GROUP BY contact_id) AND phone NOT IN ('', '0')
), expected AS (
    SELECT contact_id, remote_id, is_adopted,
           nullif(nullif(first_name, ''), '0') AS given, nullif(nullif(last_name, ''), '0') AS family,
           nullif(nullif(organization, ''), '0') AS org, nullif(nullif(job_title, ''), '0') AS title,
           [link, given, family, org, title, email, email_label, phone, phone_label] AS texts,
           [coalesce(given, family) IS NULL, coalesce(org, title) IS NULL, email IS NULL, phone IS NULL,
            nullif(email IS NOT NULL, false), nullif(phone IS NOT NULL, false)] AS flags
    FROM people
    LEFT JOIN mapped USING (contact_id)
    LEFT JOIN primary_email USING (contact_id)
    LEFT JOIN primary_phone USING (contact_id)
), stored AS (
    SELECT remote_id,
           [profile_url, name.given, name.family, organization.name, organization.title, email.address, email.label,
            phone.text, phone.label] AS stored_texts,
           [name IS NULL, organization IS NULL, email IS NULL, phone IS NULL, email.is_primary, phone.is_primary]
               AS stored_flags
    FROM directory_entries
), queued AS (
    SELECT DISTINCT contact_id, true AS is_queued FROM sync_queue
)
SELECT contact_id,
       CASE WHEN remote_id IS NULL THEN 'unmapped'
            WHEN is_adopted THEN 'adopted'
            WHEN texts IS DISTINCT FROM stored_texts OR flags IS DISTINCT FROM stored_flags THEN 'stale'
            WHEN is_queued THEN 'queued' END AS reason,
       if(remote_id IS NULL, 'create', 'update') AS action, remote_id
FROM expected LEFT JOIN stored USING (remote_id) LEFT JOIN queued USING (contact_id)
WHERE reason IS NOT NULL
UNION ALL
SELECT contact_id, 'leaver', if(remote_id IS NULL, 'noop', 'delete'), remote_id
FROM (SELECT * FROM mapped FULL JOIN queued USING (contact_id)) ANTI JOIN people USING (contact_id)
