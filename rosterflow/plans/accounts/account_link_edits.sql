WITH commands AS (
    SELECT DISTINCT command_id, action, object_type, lower(target) AS target,
           if(object_type = 'list', '', lower(member)) AS member
    FROM edit_commands
    WHERE object_type IN ('nickname', 'list', 'recipient') AND action IN ('create', 'delete')
), last_commands AS (
    SELECT * FROM commands
    WHERE target IS NOT NULL AND member IS NOT NULL
    QUALIFY command_id = max(command_id) OVER (PARTITION BY object_type, target, member)
), links AS (
    SELECT object_type, target, member, command_id
    FROM last_commands l
    WHERE action = 'create' AND NOT (object_type = 'recipient' AND EXISTS (
        SELECT 1 FROM commands d
        WHERE d.object_type = 'list' AND d.action = 'delete' AND d.target = l.target AND d.command_id > l.command_id
    ))
)
SELECT * FROM links
