WITH listed AS (
    SELECT entry_id, generate_subscripts(attributes, 1) AS place, unnest(attributes) AS item
    FROM feed_entries WHERE kind = 'item'
), edited AS (
    SELECT entry_id, place, item.name AS attr_name, item.type AS attr_type, item.value AS attr_value
    FROM listed
    WHERE item IS NOT NULL
    QUALIFY place IS DISTINCT FROM
        min(place) FILTER (item.name = 'color' AND item.type = 'text' AND item.value = 'red')
        OVER (PARTITION BY entry_id)
    UNION ALL
    SELECT entry_id, NULL, 'label', 'text', 'reviewed' FROM feed_entries WHERE kind = 'item'
)
SELECT entry_id, (row_number() OVER (PARTITION BY entry_id ORDER BY place NULLS LAST))::INT AS pos,
       attr_name, attr_type, attr_value,
       (row_number() OVER (PARTITION BY entry_id, attr_name ORDER BY place NULLS LAST))::INT AS value_no
FROM edited
