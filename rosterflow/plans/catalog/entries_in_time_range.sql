SELECT entry_id, kind, title, etag, published, updated
FROM feed_entries
WHERE updated >= TIMESTAMPTZ '2024-01-15 00:00:00+00' AND updated < TIMESTAMPTZ '2024-01-28 00:00:00+00'
  AND published >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AND published < TIMESTAMPTZ '2024-01-22 00:00:00+00'
