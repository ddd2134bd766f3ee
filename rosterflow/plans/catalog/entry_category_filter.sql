WITH listed AS (
    SELECT entry_id, kind, title, unnest(categories, recursive := true) FROM feed_entries
)
SELECT entry_id, kind, title,
       string_agg(DISTINCT term, ',' ORDER BY term) FILTER (term IN ('travel', 'sports')) AS matched
FROM listed
GROUP BY entry_id, kind, title
HAVING count(*) FILTER (scheme = 'topic' AND term = 'music') > 0
   AND count(*) FILTER (term IN ('travel', 'sports')) > 0
   AND count(*) FILTER (scheme = 'topic' AND term = 'news') = 0
