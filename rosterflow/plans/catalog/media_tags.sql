WITH trimmed AS (
    SELECT entry_id, regexp_replace(keywords, '^[[:space:]]+|[[:space:]]+$', '', 'g') AS keywords
    FROM feed_entries WHERE kind IN ('video', 'photo')
), split AS (
    SELECT entry_id, if(keywords <> '', [ltrim(tag, ' ') FOR tag IN string_split(keywords, ',')], []) AS tags
    FROM trimmed
)
SELECT entry_id, len(tags)::INT AS tag_count, tags[1] AS first_tag, coalesce(array_to_string(tags, ', '), '') AS joined
FROM split
