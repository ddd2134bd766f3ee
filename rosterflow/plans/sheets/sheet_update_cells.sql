WITH fetched AS (
    SELECT * FROM sheet_rows
    WHERE action = 'fetch' AND row_no IS NOT NULL
    QUALIFY change_id = max(change_id) OVER (PARTITION BY sheet_id, row_no)
), stored AS (
    SELECT sheet_id, row_no, cell.*
    FROM (SELECT *, generate_subscripts(cells, 1) AS place, unnest(cells) AS cell FROM fetched)
    WHERE row_no IS NOT NULL AND cell.col_no IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sheet_id, row_no, cell.col_no ORDER BY change_id DESC, place DESC) = 1
), edits AS (
    SELECT sheet_id, row_no, cell.*
    FROM (SELECT *, generate_subscripts(cells, 1) AS place, unnest(cells) AS cell FROM sheet_rows WHERE action = 'set')
    WHERE row_no IS NOT NULL AND cell.col_no IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sheet_id, row_no, cell.col_no ORDER BY change_id DESC, place DESC) = 1
), merged AS (
    SELECT sheet_id, row_no, col_no, if(e.col_no IS NULL, s.input_value, e.input_value) AS input_value,
           e.col_no IS NOT NULL AS edited, s.input_value AS old_value
    FROM stored s FULL JOIN edits e USING (sheet_id, row_no, col_no)
)
SELECT * FROM merged WHERE input_value <> ''
