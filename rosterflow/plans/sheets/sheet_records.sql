WITH fetched AS (
    SELECT * FROM sheet_rows
    WHERE action = 'fetch' AND row_no IS NOT NULL
    QUALIFY change_id = max(change_id) OVER (PARTITION BY sheet_id, row_no)
), texts AS (
    SELECT sheet_id, row_no, cells,
           [c.text FOR c IN cells IF c.name = 'name'][-1] AS name,
           [c.text FOR c IN cells IF c.name = 'city'][-1] AS city,
           [c.text FOR c IN cells IF c.name = 'quantity'][-1] AS quantity,
           [c.text FOR c IN cells IF c.name = 'price'][-1] AS price,
           [c.text FOR c IN cells IF c.name = 'total'][-1] AS total,
           [c.text FOR c IN cells IF c.name = 'note'][-1] AS note
    FROM fetched
)
SELECT sheet_id, row_no,
       regexp_replace(name, '^[[:space:]]+|[[:space:]]+$', '', 'g') AS name,
       regexp_replace(city, '^[[:space:]]+|[[:space:]]+$', '', 'g') AS city,
       regexp_replace(quantity, '^[[:space:]]+|[[:space:]]+$', '', 'g') AS quantity,
       regexp_replace(price, '^[[:space:]]+|[[:space:]]+$', '', 'g') AS price,
       regexp_replace(total, '^[[:space:]]+|[[:space:]]+$', '', 'g') AS total,
       regexp_replace(note, '^[[:space:]]+|[[:space:]]+$', '', 'g') AS note,
       coalesce(list_unique(
           [c.name FOR c IN cells IF c.name NOT IN ('name', 'city', 'quantity', 'price', 'total', 'note')]
       ), 0)::INT AS other_columns
FROM texts
