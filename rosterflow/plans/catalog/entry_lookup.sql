WITH requested AS (
    SELECT activity.video_id AS entry_id, count(*) AS requests
    FROM feed_entries WHERE kind = 'activity' AND activity.video_id IS NOT NULL GROUP BY activity.video_id
)
SELECT entry_id, requests, kind IS NOT NULL AS found, kind, owner, title, etag, updated
FROM requested LEFT JOIN feed_entries USING (entry_id)
