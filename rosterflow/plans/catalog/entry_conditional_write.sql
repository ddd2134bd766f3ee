-- Replays each target's commands one at a time. A null etag stands for a fresh one, which equals nothing.
WITH RECURSIVE commands AS (
    SELECT *, row_number() OVER (PARTITION BY target ORDER BY command_id) AS step
    FROM (SELECT DISTINCT * FROM edit_commands WHERE object_type = 'entry')
), states AS (
    SELECT target, 0::BIGINT AS step, NULL::BIGINT AS command_id, NULL::VARCHAR AS outcome,
           entry_id IS NOT NULL AS is_there, e.etag, e.title
    FROM (SELECT DISTINCT target FROM commands) LEFT JOIN feed_entries e ON entry_id = target
    UNION ALL
    SELECT target, step, command_id, result, if(result = 'applied', action <> 'delete', is_there),
           if(result = 'applied', NULL, old_etag), if(result = 'applied', if(action = 'delete', NULL, title), old_title)
    FROM (
        SELECT c.*, s.is_there, s.etag AS old_etag, s.title AS old_title,
               CASE WHEN c.target IS NULL OR action NOT IN ('create', 'update', 'delete') THEN 'invalid'
                    WHEN action = 'create' THEN if(is_there, 'exists', 'applied')
                    WHEN NOT is_there THEN 'missing'
                    WHEN action = 'delete' OR c.etag IS NULL OR c.etag IN ('*', s.etag) OR starts_with(c.etag, 'W/')
                        THEN 'applied'
                    ELSE 'conflict' END AS result
        FROM states s JOIN commands c ON c.target IS NOT DISTINCT FROM s.target AND c.step = s.step + 1
    )
)
SELECT command_id, target, outcome, title AS title_after
FROM states
WHERE step > 0
