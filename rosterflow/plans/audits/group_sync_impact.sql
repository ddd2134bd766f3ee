WITH mapped AS (
    SELECT * FROM id_map WHERE remote_id NOT IN ('', '0')
), facts AS (
    SELECT DISTINCT group_id, contact_id, remote_id IS NOT NULL AS is_mapped,
           coalesce(contact_type = 'Individual' AND is_deleted, false) AS is_deleted_person,
           coalesce(contact_type = 'Individual' AND NOT is_deleted, false) AS is_live_person
    FROM group_members LEFT JOIN contacts USING (contact_id) LEFT JOIN mapped USING (contact_id)
)
SELECT group_id, count(*) AS members,
       count(*) FILTER (is_live_person AND NOT is_mapped) AS creates,
       count(*) FILTER (is_deleted_person AND is_mapped) AS member_deletes,
       (SELECT count(*) FROM mapped) - count(*) FILTER (is_mapped) AS leaver_deletes,
       count(*) FILTER (is_mapped AND NOT is_deleted_person) AS kept
FROM facts
GROUP BY group_id
