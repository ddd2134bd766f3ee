SELECT queue_id, contact_id,
       CASE WHEN bool_or(status BETWEEN 100 AND 299) THEN 'done'
            WHEN is_deleted AND coalesce(remote_id, '') IN ('', '0') THEN 'noop'
            WHEN count(response_id) = 0 THEN 'untried'
            WHEN count(DISTINCT response_id) >= 3 THEN 'dead'
            ELSE 'retry' END AS state,
       count(DISTINCT response_id) AS attempts,
       last(status ORDER BY response_id) AS last_status
FROM sync_queue LEFT JOIN http_responses USING (queue_id)
GROUP BY queue_id, contact_id, is_deleted, remote_id
