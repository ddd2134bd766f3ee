WITH changed AS (
    SELECT entity_id FROM change_log
    WHERE entity_table = 'contact' AND modified_at > TIMESTAMPTZ '2024-01-28 00:00:00+00'
), primary_email AS (
    SELECT * FROM emails WHERE email_id IN (SELECT min(email_id) FROM emails WHERE is_primary GROUP BY contact_id)
), primary_phone AS (
    SELECT * FROM phones WHERE phone_id IN (SELECT min(phone_id) FROM phones WHERE is_primary GROUP BY contact_id)
)
SELECT contact_id, remote_id, first_name, last_name, organization, job_title,
       email, e.location_id AS email_location_id, e.is_primary AS email_is_primary,
       phone, phone_ext, type_id AS phone_type_id, p.location_id AS phone_location_id,
       p.is_primary AS phone_is_primary, is_deleted
FROM contacts
LEFT JOIN id_map USING (contact_id)
LEFT JOIN primary_email e USING (contact_id)
LEFT JOIN primary_phone p USING (contact_id)
WHERE contact_type = 'Individual' AND contact_id IN (FROM changed)
