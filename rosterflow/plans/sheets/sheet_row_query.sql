WITH fetched AS (
    SELECT * FROM sheet_rows
    WHERE action = 'fetch' AND row_no IS NOT NULL
    QUALIFY change_id = max(change_id) OVER (PARTITION BY sheet_id, row_no)
), texts AS (
    SELECT sheet_id, row_no, [c.text FOR c IN cells IF c.name = 'quantity'][-1] AS quantity,
           [c.text FOR c IN cells IF c.name = 'price'][-1] AS price
    FROM fetched
), numbers AS (
    SELECT sheet_id, row_no,
           try_cast(regexp_extract(quantity, '^[[:space:]]*(-?\d+(\.\d+)?)[[:space:]]*$', 1) AS DOUBLE) AS quantity,
           try_cast(regexp_extract(price, '^[[:space:]]*(-?\d+(\.\d+)?)[[:space:]]*$', 1) AS DOUBLE) AS price
    FROM texts
)
SELECT *, row_number() OVER (PARTITION BY sheet_id ORDER BY price DESC, row_no) AS result_no
FROM numbers
WHERE quantity >= 10 AND price < 50
