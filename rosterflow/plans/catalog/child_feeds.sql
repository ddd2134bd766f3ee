WITH children AS (
    SELECT *, if(kind = 'playlist_item', [link.href FOR link IN links IF link.rel = 'related'][1], NULL) AS video_id
    FROM feed_entries
)
SELECT c.entry_id, c.parent_id, c.kind AS relation, p.title AS parent_title, c.position_no,
       row_number() OVER (PARTITION BY c.parent_id, c.kind ORDER BY c.position_no NULLS LAST, c.updated, c.entry_id)
           AS child_no,
       count(*) OVER (PARTITION BY c.parent_id, c.kind) AS sibling_count,
       v.title AS video_title
FROM children c
JOIN feed_entries p ON p.entry_id = c.parent_id
LEFT JOIN feed_entries v ON v.entry_id = c.video_id AND v.kind = 'video'
