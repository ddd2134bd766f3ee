WITH attendees AS (
    SELECT entry_id, generate_subscripts(event.attendees, 1) AS attendee_no, unnest(event.attendees) AS who
    FROM feed_entries
)
SELECT entry_id, coalesce(attendee_no, 0)::INT AS attendee_no, who.email AS email, who.rel AS rel,
       who.status AS attendee_status, event.place AS place,
       list_min([span.start_time FOR span IN event.times]) AS first_start
FROM feed_entries LEFT JOIN attendees USING (entry_id)
WHERE kind = 'event'
