WITH orphans AS (
    SELECT remote_id, try_cast(
               regexp_extract(profile_url, '^https://crm\.example\.org/contact/view\?reset=1&cid=([0-9]{1,18})$', 1)
               AS BIGINT
           ) AS contact_id
    FROM directory_entries ANTI JOIN id_map USING (remote_id)
), booked AS (
    SELECT contact_id, remote_id AS mapped_remote_id FROM id_map SEMI JOIN directory_entries USING (remote_id)
)
SELECT remote_id, contact_id, mapped_remote_id,
       CASE WHEN contact_id IS NULL THEN 'foreign'
            WHEN is_deleted IS NOT false THEN 'contact_gone'
            WHEN mapped_remote_id IS NOT NULL THEN 'duplicate'
            ELSE 'unbooked' END AS verdict
FROM orphans LEFT JOIN contacts USING (contact_id) LEFT JOIN booked USING (contact_id)
