SELECT entry_id, owner, title, title = 'Budget' AS is_exact
FROM feed_entries
WHERE kind = 'document' AND contains(title, 'Budget')
