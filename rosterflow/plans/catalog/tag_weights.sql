WITH tags AS (
    SELECT entry_id, owner, parent_id,
           regexp_replace(unnest(string_split(keywords, ',')), '^[[:space:]]+|[[:space:]]+$', '', 'g') AS tag
    FROM feed_entries WHERE kind = 'photo'
), scoped AS (
    SELECT 'user' AS scope, owner AS scope_key, tag, entry_id FROM tags
    UNION ALL
    SELECT 'album', parent_id, tag, entry_id FROM tags WHERE parent_id IS NOT NULL
)
SELECT scope, scope_key, tag, count(*) AS weight, count(DISTINCT entry_id) AS photos
FROM scoped
WHERE tag <> ''
GROUP BY scope, scope_key, tag
