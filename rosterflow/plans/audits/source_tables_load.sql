WITH sizes AS (
    SELECT 'contacts' AS table_name, count(*) AS rows_read FROM contacts
    UNION ALL SELECT 'emails', count(*) FROM emails
    UNION ALL SELECT 'phones', count(*) FROM phones
    UNION ALL SELECT 'change_log', count(*) FROM change_log
    UNION ALL SELECT 'group_members', count(*) FROM group_members
    UNION ALL SELECT 'id_map', count(*) FROM id_map
), stored AS (
    SELECT 'contacts' AS table_name, contact_id, true AS refers FROM (SELECT DISTINCT * FROM contacts)
    UNION ALL SELECT 'emails', contact_id, true FROM (SELECT DISTINCT * FROM emails)
    UNION ALL SELECT 'phones', contact_id, true FROM (SELECT DISTINCT * FROM phones)
    UNION ALL SELECT 'change_log', entity_id, entity_table = 'contact' FROM (SELECT DISTINCT * FROM change_log)
    UNION ALL SELECT 'group_members', contact_id, true FROM (SELECT DISTINCT * FROM group_members)
    UNION ALL SELECT 'id_map', contact_id, true FROM (SELECT DISTINCT * FROM id_map)
)
SELECT table_name, rows_read, count(refers) AS rows_stored,
       count(*) FILTER (refers AND contact_id IS NULL) AS null_contact,
       count(contact_id) FILTER (refers AND contact_id NOT IN (SELECT contact_id FROM contacts)) AS unknown_contact
FROM sizes LEFT JOIN stored USING (table_name)
GROUP BY table_name, rows_read
