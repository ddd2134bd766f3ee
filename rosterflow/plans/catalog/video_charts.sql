WITH videos AS (
    SELECT * FROM feed_entries WHERE kind = 'video'
), metrics AS (
    SELECT 'most_viewed' AS chart, entry_id, published, video.views::DOUBLE AS metric FROM videos
    UNION ALL
    SELECT 'recently_featured', entry_id, published, floor(epoch(video.featured_at)) FROM videos
    UNION ALL
    SELECT 'top_rated', v.entry_id, v.published, avg(r.activity.rating)
    FROM videos v JOIN feed_entries r ON r.activity.video_id = v.entry_id
    WHERE r.activity.type = 'video_rated' AND r.activity.rating BETWEEN 1 AND 5
    GROUP BY v.entry_id, v.published
)
SELECT chart, period, (row_number() OVER (PARTITION BY chart, period ORDER BY metric DESC, entry_id))::INT AS place_no,
       entry_id, metric
FROM metrics, (VALUES ('today', 1), ('this_week', 7), ('this_month', 30), ('all_time', NULL)) AS periods(period, days)
WHERE metric IS NOT NULL AND (
    days IS NULL OR (
        published >= TIMESTAMPTZ '2024-02-01 00:00:00+00' - to_hours(24 * days)
        AND published < TIMESTAMPTZ '2024-02-01 00:00:00+00'
    )
)
QUALIFY place_no <= 25
