WITH ratings AS (
    SELECT activity.video_id AS video_id, activity.rating AS rating,
           coalesce(activity.rating BETWEEN 1 AND 5, false) AS is_valid, owner, updated, entry_id
    FROM feed_entries
    WHERE kind = 'activity' AND activity.type = 'video_rated' AND activity.video_id IS NOT NULL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY video_id, owner, is_valid ORDER BY updated DESC, entry_id DESC) AS age
    FROM ratings
)
SELECT video_id, count(*) FILTER (is_valid AND age = 1) AS num_raters,
       avg(rating) FILTER (is_valid AND age = 1) AS average_rating, count(*) FILTER (NOT is_valid) AS rejected
FROM ranked
GROUP BY video_id
