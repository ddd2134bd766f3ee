WITH mapped AS (
    SELECT * FROM id_map WHERE remote_id NOT IN ('', '0')
), primary_email AS (
    SELECT * FROM emails WHERE email_id IN (SELECT min(email_id) FROM emails WHERE is_primary GROUP BY contact_id)
), logged AS (
    SELECT entity_id AS contact_id, count(DISTINCT log_id) AS changes, max(modified_at) AS last_change
    FROM change_log
    WHERE entity_table = 'contact' AND modified_at > TIMESTAMPTZ '2024-01-28 00:00:00+00'
    GROUP BY entity_id
)
SELECT contact_id,
       if(remote_id IS NULL, if(is_deleted, 'noop', 'created'), if(is_deleted, 'deleted', 'updated')) AS outcome,
       changes, last_change, (outcome = 'created')::BIGINT AS creates,
       if(is_deleted, NULL, nullif(nullif(last_name, ''), '0')) AS last_name,
       if(is_deleted, NULL, nullif(nullif(email, ''), '0')) AS email
FROM contacts
JOIN logged USING (contact_id)
LEFT JOIN mapped USING (contact_id)
LEFT JOIN primary_email USING (contact_id)
WHERE contact_type = 'Individual'
