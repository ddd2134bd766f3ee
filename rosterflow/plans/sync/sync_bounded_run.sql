WITH changed AS (
    SELECT entity_id FROM change_log
    WHERE entity_table = 'contact' AND modified_at > TIMESTAMPTZ '2024-01-28 00:00:00+00'
), settings AS (
    SELECT setting, max_processed, depth < 3 * max_processed AS refilled
    FROM (
        SELECT 'default' AS setting, 50 AS max_processed, count(*) AS depth FROM sync_queue
        UNION ALL
        SELECT 'half', (count(*) + 1) // 2, count(*) FROM sync_queue
    )
), candidates AS (
    SELECT false AS is_new, queue_id AS place, contact_id, remote_id, is_deleted FROM sync_queue
    UNION ALL
    SELECT true, contact_id, contact_id, remote_id, is_deleted
    FROM contacts LEFT JOIN id_map USING (contact_id)
    WHERE contact_type = 'Individual' AND contact_id IN (FROM changed)
), queued AS (
    SELECT *, row_number() OVER (PARTITION BY setting ORDER BY is_new, place) <= max_processed AS taken
    FROM settings JOIN candidates ON refilled OR NOT is_new
), judged AS (
    SELECT setting, taken, is_deleted, coalesce(remote_id, '') NOT IN ('', '0') AS has_id,
           taken AND 1 = row_number() OVER (
               PARTITION BY setting, taken, contact_id ORDER BY is_new DESC, place DESC
           ) AS sent
    FROM queued
)
SELECT setting, max_processed, refilled,
       greatest(
           TIMESTAMPTZ '2024-01-28 00:00:00+00',
           if(refilled, (SELECT max(modified_at) FROM change_log WHERE entity_table = 'contact'), NULL)
       ) AS mark,
       count(*) FILTER (sent AND NOT is_deleted AND NOT has_id) AS created,
       count(*) FILTER (sent AND NOT is_deleted AND has_id) AS updated,
       count(*) FILTER (sent AND is_deleted AND has_id) AS deleted,
       count(*) FILTER (taken) AS processed,
       count(*) FILTER (NOT taken) AS remaining
FROM settings LEFT JOIN judged USING (setting)
GROUP BY setting, max_processed, refilled
