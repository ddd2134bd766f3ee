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
SELECT contact_id,
       count(*) FILTER (action = 'create') AS creates, count(*) FILTER (action = 'update') AS updates,
       count(*) FILTER (action = 'delete') AS deletes, count(*) FILTER (action = 'noop') AS noops,
       max(queue_id) AS last_queue_id, arg_max(action, queue_id) AS last_action,
       NOT arg_max(is_deleted, queue_id) AS mapped
FROM steps
GROUP BY contact_id
