WITH split AS (
    -- An empty word closes each field, so that no phrase spans two.
    SELECT entry_id, kind, title, flatten([
               [lower(word) FOR word IN regexp_extract_all(coalesce(field, ''), '[\p{L}\p{Nd}]+')] || ['']
               FOR field IN [title, summary, content]
           ]) AS words
    FROM feed_entries
)
SELECT entry_id, kind, title, len([word FOR word IN words IF word = 'garden']) AS term_hits
FROM split
WHERE list_contains(words, 'garden') AND NOT list_contains(words, 'draft')
  AND contains(' ' || array_to_string(words, ' '), ' winter market ')
