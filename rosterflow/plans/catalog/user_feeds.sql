WITH added AS (
    SELECT owner AS user_name,
           CASE activity.type WHEN 'video_uploaded' THEN 'uploads' WHEN 'video_favorited' THEN 'favorites'
                WHEN 'user_subscription_added' THEN 'subscriptions' WHEN 'friend_added' THEN 'friends' END AS feed,
           if(starts_with(activity.type, 'video'), activity.video_id, activity.user_name) AS item,
           max(updated) AS added_at
    FROM feed_entries WHERE kind = 'activity'
    GROUP BY ALL
)
SELECT user_name, feed, row_number() OVER (PARTITION BY user_name, feed ORDER BY added_at DESC, item) AS item_no,
       item, title, added_at
FROM added LEFT JOIN feed_entries ON entry_id = item AND kind = 'video'
WHERE feed IS NOT NULL AND item IS NOT NULL
