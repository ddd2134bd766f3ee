WITH channels AS (
    SELECT 'email' AS channel, contact_id, email_id AS id, email AS value, is_primary FROM emails
    UNION ALL
    SELECT 'phone', contact_id, phone_id, phone, is_primary FROM phones
)
SELECT contact_id, channel, count(*) AS total_rows, count(*) FILTER (is_primary) AS primary_rows,
       count(DISTINCT value) FILTER (is_primary) AS distinct_values, min(id) FILTER (is_primary) AS chosen_id
FROM channels JOIN contacts USING (contact_id)
WHERE contact_type = 'Individual' AND NOT is_deleted
GROUP BY contact_id, channel
HAVING primary_rows <> 1
