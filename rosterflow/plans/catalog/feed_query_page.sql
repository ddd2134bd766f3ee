SELECT entry_id, row_number() OVER (ORDER BY updated DESC, entry_id) AS result_no, kind, title, updated,
       count(*) OVER () AS total_results, if(count(*) OVER () > 35, 36, NULL)::BIGINT AS next_start
FROM feed_entries
WHERE visibility = 'public' AND updated >= TIMESTAMPTZ '2023-12-01 00:00:00+00'
  AND len([c FOR c IN categories IF c.scheme = 'topic' AND c.term = 'music']) > 0
QUALIFY result_no BETWEEN 11 AND 35
