SELECT queue_id, 'https://crm.example.org/contact/view?reset=1&cid=' || contact_id AS profile_url,
       nullif(nullif(first_name, ''), '0') AS given_name,
       nullif(nullif(last_name, ''), '0') AS family_name,
       nullif(nullif(organization, ''), '0') AS org_name,
       nullif(nullif(job_title, ''), '0') AS org_title,
       CASE WHEN organization NOT IN ('', '0') OR job_title NOT IN ('', '0') THEN 'work' END AS org_label,
       nullif(nullif(email, ''), '0') AS email,
       CASE WHEN email NOT IN ('', '0') THEN
           CASE email_location_id WHEN 1 THEN 'home' WHEN 2 THEN 'work' ELSE 'other' END
       END AS email_label,
       CASE WHEN email NOT IN ('', '0') AND email_is_primary THEN true END AS email_primary,
       nullif(nullif(phone, ''), '0') || coalesce(' x' || nullif(nullif(phone_ext, ''), '0'), '') AS phone_text,
       CASE WHEN phone NOT IN ('', '0') THEN
           CASE WHEN phone_type_id = 1 AND phone_location_id = 1 THEN 'home'
                WHEN phone_type_id = 1 AND phone_location_id IN (2, 3, 5) THEN 'work'
                WHEN phone_type_id = 2 THEN 'mobile'
                WHEN phone_type_id = 3 AND phone_location_id = 1 THEN 'home_fax'
                WHEN phone_type_id = 3 AND phone_location_id IN (2, 3, 5) THEN 'work_fax'
                WHEN phone_type_id = 3 THEN 'fax'
                WHEN phone_type_id = 4 THEN 'pager'
                ELSE 'other' END
       END AS phone_label,
       CASE WHEN phone NOT IN ('', '0') AND phone_is_primary THEN true END AS phone_primary
FROM sync_queue
WHERE NOT is_deleted
