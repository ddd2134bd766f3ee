-- Compares every window of every document with every window of every item, which the job itself avoids.
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS text_no, doc_id, item_id, regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words, is_item
    FROM (SELECT doc_id, NULL AS item_id, text, false AS is_item FROM documents
          UNION ALL SELECT NULL, item_id::VARCHAR, text, true FROM benchmark)
), places AS (
    SELECT text_no, item_id, is_item, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM texts
), runs AS (
    -- Slicing a text's list of words at every place would copy the whole list each time.
    SELECT *, list(word) OVER (PARTITION BY text_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS ahead
    FROM places
), item_windows AS (
    SELECT DISTINCT item_id, len(ahead) AS width, array_to_string(ahead, ' ') AS phrase
    FROM runs WHERE is_item AND len(ahead) = least(n_words, 13)
), document_windows AS (
    SELECT text_no, place, array_to_string(ahead[:width], ' ') AS phrase
    FROM (SELECT text_no, place, ahead, unnest((SELECT list(DISTINCT width) FROM item_windows)) AS width
          FROM runs WHERE NOT is_item)
    WHERE width <= len(ahead)
), hits AS (
    SELECT text_no, count(DISTINCT word_no) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM (SELECT text_no, item_id, unnest(range(place, place + width)) AS word_no
          FROM document_windows JOIN item_windows USING (phrase))
    GROUP BY text_no
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (text_no)
WHERE NOT is_item
