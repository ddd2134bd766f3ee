WITH changed AS (
    SELECT entity_id FROM change_log
    WHERE entity_table = 'contact' AND modified_at > TIMESTAMPTZ '2024-01-28 00:00:00+00'
), successes AS (
    SELECT * FROM http_responses WHERE queue_id IS NOT NULL AND status BETWEEN 100 AND 299
), waiting AS (
    SELECT * FROM sync_queue WHERE queue_id NOT IN (SELECT queue_id FROM successes)
)
SELECT (SELECT count(*) FROM sync_queue) AS queued,
       (SELECT count(DISTINCT queue_id) FROM successes) AS processed,
       (SELECT count(*) FROM waiting) AS remaining,
       (SELECT count(DISTINCT contact_id) FROM waiting) AS remaining_contacts,
       (SELECT max(run_no) FROM http_responses) AS last_run,
       (SELECT max(received_at) FROM successes) AS last_success,
       (SELECT count(*) FROM contacts WHERE contact_type = 'Individual' AND contact_id IN (FROM changed))
           AS changes_waiting
