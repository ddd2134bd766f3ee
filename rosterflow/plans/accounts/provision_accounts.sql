-- Replays each user's commands one at a time.
WITH RECURSIVE commands AS (
    SELECT *, lower(target) AS user_name, row_number() OVER (PARTITION BY lower(target) ORDER BY command_id) AS step
    FROM (SELECT DISTINCT * FROM edit_commands WHERE object_type = 'user' AND target IS NOT NULL)
), states AS (
    SELECT DISTINCT user_name, 0::BIGINT AS step, 0::BIGINT AS refused,
           NULL::STRUCT(given VARCHAR, family VARCHAR, quota INT, suspended BOOLEAN, command_id BIGINT) AS account
    FROM commands
    UNION ALL
    SELECT c.user_name, c.step,
           refused + if(
               account IS NULL, action <> 'create', action NOT IN ('update', 'suspend', 'restore', 'delete')
           )::INT,
           CASE WHEN account IS NULL
                    THEN if(action = 'create', (given_name, family_name, quota_mb, false, c.command_id), account)
                WHEN action = 'delete' THEN NULL
                WHEN action = 'update' THEN (
                    coalesce(given_name, account.given), coalesce(family_name, account.family),
                    coalesce(quota_mb, account.quota), account.suspended, c.command_id
                )
                WHEN action IN ('suspend', 'restore')
                    THEN (account.given, account.family, account.quota, action = 'suspend', c.command_id)
                ELSE account END
    FROM states s JOIN commands c ON c.user_name = s.user_name AND c.step = s.step + 1
), final AS (
    SELECT * FROM states QUALIFY step = max(step) OVER (PARTITION BY user_name)
)
SELECT user_name, account.given AS given_name, account.family AS family_name, account.quota AS quota_mb,
       account.suspended AS suspended, account.command_id AS last_command_id, refused
FROM final
WHERE account IS NOT NULL
