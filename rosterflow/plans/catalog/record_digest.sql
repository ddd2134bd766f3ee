SELECT owner, count(*) AS record_count, min(updated) AS first_updated, max(updated) AS last_updated,
       first(title ORDER BY updated DESC, entry_id) AS latest_title,
       string_agg(entry_id, ' ' ORDER BY updated DESC, entry_id) AS entry_ids
FROM feed_entries
WHERE kind = 'record'
GROUP BY owner
