SELECT entry_id,
       regexp_replace(title, '^[[:space:]]+|[[:space:]]+$', '', 'g') AS title,
       regexp_replace(summary, '^[[:space:]]+|[[:space:]]+$', '', 'g') AS description,
       video.duration AS duration, video.views AS views,
       [c.url FOR c IN video.contents IF c.type = 'application/x-shockwave-flash'][1] AS player_url,
       coalesce(len(video.thumbnails), 0)::INT AS thumbnail_count, video.thumbnails[1].url AS thumbnail_url,
       [c.term FOR c IN categories IF c.scheme = 'topic'][1] AS category,
       list_aggregate([c.term FOR c IN categories IF c.scheme = 'devtag'], 'string_agg', ',') AS developer_tags,
       coalesce(visibility = 'private', false) AS is_private, video.no_embed IS NOT true AS embeddable,
       if(video.draft = 'yes', video.state, NULL) AS draft_state
FROM feed_entries
WHERE kind = 'video'
