SELECT entry_id, kind, title, video.safe_level AS facet_level
FROM feed_entries
WHERE visibility = 'public' AND kind = 'video' AND video.uploader = 'partner'
  AND len([c FOR c IN video.contents IF c.format = 5]) > 0 AND video.safe_level IN ('moderate', 'strict')
UNION ALL
SELECT entry_id, kind, title, viewability
FROM feed_entries
WHERE visibility = 'public' AND kind = 'volume' AND viewability IN ('partial', 'full')
