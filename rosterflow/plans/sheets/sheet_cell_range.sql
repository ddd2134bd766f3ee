WITH fetched AS (
    SELECT * FROM sheet_rows
    WHERE action = 'fetch' AND row_no IS NOT NULL
    QUALIFY change_id = max(change_id) OVER (PARTITION BY sheet_id, row_no)
), stored AS (
    SELECT sheet_id, row_no, cell.*
    FROM (SELECT *, generate_subscripts(cells, 1) AS place, unnest(cells) AS cell FROM fetched)
    WHERE row_no IS NOT NULL AND cell.col_no IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sheet_id, row_no, cell.col_no ORDER BY change_id DESC, place DESC) = 1
), grid AS (
    SELECT sheet_id, row_no::INT AS row_no, col_no::INT AS col_no
    FROM (SELECT DISTINCT sheet_id FROM sheet_rows WHERE action = 'fetch'),
         generate_series(2, 20) AS r(row_no), generate_series(2, 5) AS c(col_no)
)
SELECT sheet_id, row_no, col_no, chr(64 + col_no) || row_no AS address, stored.col_no IS NOT NULL AS has_cell,
       input_value, text AS cell_text
FROM grid LEFT JOIN stored USING (sheet_id, row_no, col_no)
