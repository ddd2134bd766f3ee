WITH before AS (
    SELECT queue_id, contact_id, is_deleted,
           coalesce(
               NOT lag(is_deleted) OVER (PARTITION BY contact_id ORDER BY queue_id),
               contact_id IN (SELECT contact_id FROM id_map WHERE remote_id NOT IN ('', '0'))
           ) AS was_mapped
    FROM sync_queue
), steps AS (
    SELECT *, if(is_deleted, if(was_mapped, 'delete', 'noop'), if(was_mapped, 'update', 'create')) AS action
    FROM before
)
SELECT queue_id, contact_id, row_number() OVER history AS step_no, action,
       count(*) FILTER (action = 'create') OVER history AS creates_so_far, NOT is_deleted AS mapped_after
FROM steps
WINDOW history AS (PARTITION BY contact_id ORDER BY queue_id)
