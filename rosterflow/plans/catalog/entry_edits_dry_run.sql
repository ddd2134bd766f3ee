SELECT command_id, target,
       CASE WHEN target IS NULL OR action NOT IN ('create', 'update', 'delete') THEN 'invalid'
            WHEN action = 'create' THEN if(entry_id IS NULL, 'would_apply', 'exists')
            WHEN entry_id IS NULL THEN 'missing'
            WHEN action = 'delete' OR c.etag IS NULL OR c.etag IN ('*', e.etag) OR starts_with(c.etag, 'W/')
                THEN 'would_apply'
            ELSE 'conflict' END AS outcome,
       e.title AS old_title, if(outcome = 'would_apply' AND action <> 'delete', c.title, NULL) AS new_title
FROM (SELECT DISTINCT * FROM edit_commands WHERE object_type = 'entry') c
LEFT JOIN feed_entries e ON entry_id = target
