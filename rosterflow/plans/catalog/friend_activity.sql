WITH friends AS (
    SELECT DISTINCT owner AS user_name, activity.user_name AS friend
    FROM feed_entries
    WHERE kind = 'activity' AND activity.type = 'friend_added' AND activity.user_name <> owner
)
SELECT user_name, (row_number() OVER (PARTITION BY user_name ORDER BY updated DESC, entry_id))::INT AS item_no,
       friend, entry_id, activity.type AS activity_type, updated
FROM friends JOIN feed_entries ON owner = friend AND kind = 'activity'
QUALIFY item_no <= 25
