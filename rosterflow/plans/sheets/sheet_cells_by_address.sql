WITH RECURSIVE fetched AS (
    SELECT * FROM sheet_rows
    WHERE action = 'fetch' AND row_no IS NOT NULL
    QUALIFY change_id = max(change_id) OVER (PARTITION BY sheet_id, row_no)
), stored AS (
    SELECT sheet_id, row_no, cell.*
    FROM (SELECT *, generate_subscripts(cells, 1) AS place, unnest(cells) AS cell FROM fetched)
    WHERE row_no IS NOT NULL AND cell.col_no IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sheet_id, row_no, cell.col_no ORDER BY change_id DESC, place DESC) = 1
), spelled AS (
    SELECT DISTINCT col_no, col_no AS rest, '' AS letters FROM stored WHERE col_no >= 1
    UNION ALL
    SELECT col_no, (rest - 1) // 26, chr(65 + (rest - 1) % 26) || letters FROM spelled WHERE rest > 0
)
SELECT sheet_id, letters || row_no AS address, row_no, col_no, input_value AS formula,
       regexp_replace(text, '^[[:space:]]+|[[:space:]]+$', '', 'g') AS cell_value, numeric_value
FROM stored JOIN spelled USING (col_no)
WHERE rest = 0 AND row_no >= 1
