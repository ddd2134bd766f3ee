WITH times AS (
    SELECT entry_id, owner, title, generate_subscripts(event.times, 1)::INT AS time_no, unnest(event.times) AS span
    FROM feed_entries WHERE kind = 'event' AND event.status IS DISTINCT FROM 'canceled'
)
SELECT entry_id, time_no, owner, title, span.start_time AS start_time,
       coalesce(span.end_time, span.start_time) AS end_time
FROM times
WHERE start_time < TIMESTAMPTZ '2024-01-22 00:00:00+00' AND end_time > TIMESTAMPTZ '2024-01-08 00:00:00+00'
