WITH times AS (
    SELECT entry_id, generate_subscripts(event.times, 1)::INT AS time_no, unnest(event.times) AS span
    FROM feed_entries WHERE kind = 'event'
), reminders AS (
    SELECT entry_id, time_no, generate_subscripts(span.reminders, 1)::INT AS reminder_no,
           span.start_time AS start_time, unnest(span.reminders) AS r
    FROM times
)
SELECT entry_id, time_no, reminder_no, start_time, r.method AS method,
       CASE WHEN r.absolute_time IS NOT NULL THEN 'absolute_time' WHEN r.days <> 0 THEN 'days'
            WHEN r.hours <> 0 THEN 'hours' WHEN r.minutes <> 0 THEN 'minutes' ELSE 'none' END AS basis,
       CASE basis WHEN 'absolute_time' THEN r.absolute_time
                  WHEN 'days' THEN start_time - to_hours(24 * r.days::BIGINT)
                  WHEN 'hours' THEN start_time - to_hours(r.hours)
                  WHEN 'minutes' THEN start_time - to_minutes(r.minutes) END AS due_at
FROM reminders
