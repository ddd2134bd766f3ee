WITH numbered AS (
    SELECT entry_id, kind, count(*) OVER (PARTITION BY kind) AS total_results,
           row_number() OVER (PARTITION BY kind ORDER BY published DESC NULLS LAST, entry_id) AS result_no
    FROM feed_entries
), paged AS (
    SELECT *, (result_no + 24) // 25 AS page_no FROM numbered
)
SELECT entry_id, kind, result_no, page_no, min(result_no) OVER (PARTITION BY kind, page_no) AS start_index,
       total_results, page_no < max(page_no) OVER (PARTITION BY kind) AS has_next
FROM paged
