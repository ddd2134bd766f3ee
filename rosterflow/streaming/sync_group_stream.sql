WITH changed AS (
    SELECT entity_id FROM change_log
    WHERE entity_table = 'contact' AND modified_at > TIMESTAMPTZ '2024-01-28 00:00:00+00'
), members AS (
    SELECT contact_id FROM group_members WHERE group_id IN (1, 2)
), mapped AS (
    SELECT * FROM id_map WHERE remote_id NOT IN ('', '0')
), people AS (
    SELECT * FROM contacts WHERE contact_type = 'Individual' AND contact_id IN (FROM members)
), outcomes AS (
    SELECT contact_id, remote_id AS old_remote_id,
           CASE WHEN remote_id IS NULL THEN 'created'
                WHEN contact_id NOT IN (FROM members) THEN 'left'
                WHEN is_deleted THEN 'deleted'
                WHEN NOT is_deleted AND contact_id IN (FROM changed) THEN 'updated'
                ELSE 'untouched' END AS outcome
    FROM mapped FULL JOIN people USING (contact_id)
    WHERE remote_id IS NOT NULL OR NOT is_deleted
)
SELECT contact_id, outcome, old_remote_id, outcome NOT IN ('left', 'deleted') AS mapped
FROM outcomes
