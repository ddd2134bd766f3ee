WITH numbered AS (
    SELECT owner, entry_id, count(*) OVER (PARTITION BY owner) AS total_results,
           row_number() OVER (PARTITION BY owner ORDER BY updated DESC, entry_id) AS place
    FROM feed_entries WHERE kind = 'record'
)
SELECT owner, (place + 24) // 25 AS page_no, total_results, max(place) < total_results AS has_next,
       string_agg(entry_id, ' ' ORDER BY place) AS entry_ids
FROM numbered
GROUP BY owner, page_no, total_results
