WITH mapped AS (
    SELECT * FROM id_map WHERE remote_id NOT IN ('', '0')
), logged AS (
    SELECT entity_id AS contact_id, max(modified_at) AS last_logged
    FROM change_log WHERE entity_table = 'contact' GROUP BY entity_id
)
SELECT contact_id,
       CASE WHEN remote_id IS NOT NULL AND is_deleted IS NULL THEN 'purged'
            WHEN contact_type IS DISTINCT FROM 'Individual' THEN if(remote_id IS NULL, NULL, 'retyped')
            WHEN last_logged > TIMESTAMPTZ '2024-01-28 00:00:00+00' THEN NULL
            WHEN remote_id IS NOT NULL AND is_deleted THEN 'deleted_unseen'
            WHEN remote_id IS NULL AND NOT is_deleted THEN 'never_sent' END AS reason,
       remote_id, last_logged
FROM contacts FULL JOIN mapped USING (contact_id) LEFT JOIN logged USING (contact_id)
WHERE reason IS NOT NULL
