-- Scores every pair of videos that share anything, which related_videos avoids. It measures that job's recall.
WITH videos AS (
    SELECT entry_id AS video_id, keywords, categories FROM feed_entries WHERE kind = 'video'
), last_ratings AS (
    SELECT activity.video_id AS video_id, owner, activity.rating AS rating
    FROM feed_entries
    WHERE kind = 'activity' AND activity.type = 'video_rated' AND activity.rating BETWEEN 1 AND 5
    QUALIFY row_number() OVER (PARTITION BY activity.video_id, owner ORDER BY updated DESC, entry_id DESC) = 1
), mentions AS (
    SELECT video_id, 'tag' AS sort,
           lower(regexp_replace(unnest(string_split(keywords, ',')), '^[[:space:]]+|[[:space:]]+$', '', 'g')) AS name
    FROM videos
    UNION SELECT video_id, 'category', lower(unnest(categories).term) FROM videos
    UNION SELECT video_id, 'fan', owner FROM last_ratings WHERE rating >= 4
    UNION SELECT activity.video_id, 'fan', owner
    FROM feed_entries WHERE kind = 'activity' AND activity.type = 'video_favorited'
), signals AS (
    SELECT video_id, sort, name, count(*) OVER (PARTITION BY sort, name) AS holders,
           count(DISTINCT video_id) OVER () AS catalog_size
    FROM mentions JOIN videos USING (video_id)
    WHERE sort = 'fan' OR name <> ''
)
SELECT a.video_id, b.video_id AS related_id,
       sum(round(ln(1 + a.catalog_size / a.holders) * 1000000)::BIGINT) / 1000000 AS score, count(*) AS shared_signals
FROM signals a JOIN signals b USING (sort, name)
WHERE a.video_id <> b.video_id
GROUP BY a.video_id, b.video_id
