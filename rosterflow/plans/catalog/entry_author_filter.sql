WITH listed AS (
    SELECT entry_id, kind, updated, generate_subscripts(authors, 1)::INT AS author_no, unnest(authors) AS author
    FROM feed_entries
)
SELECT entry_id, kind, updated, author_no, author.name AS author_name
FROM listed
WHERE lower(author.name) IN ('newsdesk', 'archive@example.org')
   OR lower(author.email) IN ('newsdesk', 'archive@example.org')
QUALIFY author_no = min(author_no) OVER (PARTITION BY entry_id)
