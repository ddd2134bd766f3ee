WITH items AS (
    SELECT entry_id, [a.value FOR a IN attributes IF a.name = 'brand'][1] AS brand,
           try_cast(
               regexp_extract([a.value FOR a IN attributes IF a.name = 'price'][1], '^ *(\d+(\.\d+)?) *$', 1) AS DOUBLE
           ) AS price
    FROM feed_entries
    WHERE kind = 'item'
      AND [a.value FOR a IN attributes IF a.name = 'item_type'][1] = 'products'
      AND [a.value FOR a IN attributes IF a.name = 'condition'][1] = 'new'
), uncrowded AS (
    SELECT *, (row_number() OVER (PARTITION BY brand ORDER BY price, entry_id))::INT AS brand_no
    FROM items WHERE price BETWEEN 10 AND 100
    QUALIFY brand_no <= 2
)
SELECT *, row_number() OVER (ORDER BY price, entry_id) AS result_no
FROM uncrowded
