WITH records AS (
    SELECT entry_id, owner, updated, [c.term FOR c IN categories IF c.scheme = 'section'][1] AS section,
           [c.term FOR c IN categories IF c.scheme = 'item'][1] AS item
    FROM feed_entries WHERE kind = 'record'
)
SELECT entry_id, owner, section, item,
       (dense_rank() OVER (PARTITION BY owner, section ORDER BY item))::INT AS group_no,
       (row_number() OVER (PARTITION BY owner, section, item ORDER BY updated DESC, entry_id))::INT AS row_no,
       count(*) OVER (PARTITION BY owner, section, item) AS group_size
FROM records
WHERE section IS NOT NULL AND item IS NOT NULL
QUALIFY group_no BETWEEN 2 AND 4 AND row_no <= 2
