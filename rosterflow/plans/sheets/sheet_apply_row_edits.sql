WITH fetched AS (
    SELECT * FROM sheet_rows
    WHERE action = 'fetch' AND row_no IS NOT NULL
    QUALIFY change_id = max(change_id) OVER (PARTITION BY sheet_id, row_no)
), surviving AS (
    SELECT * FROM fetched ANTI JOIN (SELECT * FROM sheet_rows WHERE action = 'delete') USING (sheet_id, row_no)
), replaced AS (
    SELECT * FROM sheet_rows SEMI JOIN surviving USING (sheet_id, row_no)
    WHERE action = 'replace'
    QUALIFY change_id = max(change_id) OVER (PARTITION BY sheet_id, row_no)
), appended AS (
    SELECT * REPLACE (
               (SELECT coalesce(max(row_no), 1) FROM fetched WHERE sheet_id = a.sheet_id)
               + row_number() OVER (PARTITION BY sheet_id ORDER BY change_id) AS row_no
           )
    FROM sheet_rows a WHERE action = 'append'
), resulting AS (
    SELECT * FROM surviving ANTI JOIN replaced USING (sheet_id, row_no)
    UNION ALL SELECT * FROM replaced
    UNION ALL SELECT * FROM appended
)
SELECT sheet_id, row_no::INT AS row_no, action AS origin, change_id, coalesce(len(cells), 0)::INT AS cell_count,
       coalesce(array_to_string([coalesce(c.text, '') FOR c IN cells], '|'), '') AS row_text
FROM resulting
