WITH primary_email AS (
    SELECT * FROM emails WHERE email_id IN (SELECT min(email_id) FROM emails WHERE is_primary GROUP BY contact_id)
), primary_phone AS (
    SELECT * FROM phones WHERE phone_id IN (SELECT min(phone_id) FROM phones WHERE is_primary GROUP BY contact_id)
), fields AS (
    SELECT contact_id, unnest([
               {'field': 'remote_id', 'width': 32, 'value': remote_id},
               {'field': 'first_name', 'width': 64, 'value': first_name},
               {'field': 'last_name', 'width': 64, 'value': last_name},
               {'field': 'organization', 'width': 128, 'value': organization},
               {'field': 'job_title', 'width': 255, 'value': job_title},
               {'field': 'email', 'width': 64, 'value': email},
               {'field': 'phone', 'width': 32, 'value': phone},
               {'field': 'phone_ext', 'width': 32, 'value': phone_ext}
           ], recursive := true)
    FROM contacts
    LEFT JOIN id_map USING (contact_id)
    LEFT JOIN primary_email USING (contact_id)
    LEFT JOIN primary_phone USING (contact_id)
    WHERE contact_type = 'Individual'
)
SELECT contact_id, field, width AS max_length, length(value)::INT AS actual_length, left(value, width) AS cut_value
FROM fields
WHERE length(value) > width
