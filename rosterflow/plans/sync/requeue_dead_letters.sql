WITH tries AS (
    SELECT queue_id, count(*) AS attempts, count(*) FILTER (status BETWEEN 400 AND 499) AS refusals,
           bool_or(status BETWEEN 100 AND 299) AS is_done
    FROM (SELECT DISTINCT response_id, queue_id, status FROM http_responses)
    GROUP BY queue_id
), judged AS (
    SELECT queue_id, contact_id,
           CASE WHEN coalesce(attempts, 0) < 3 THEN 'waiting'
                WHEN queue_id < max(queue_id) OVER (PARTITION BY contact_id) THEN 'superseded'
                WHEN refusals >= 3 THEN 'held'
                ELSE 'requeued' END AS state,
           coalesce(attempts, 0) AS attempts, coalesce(refusals, 0) AS refusals
    FROM sync_queue LEFT JOIN tries USING (queue_id)
    QUALIFY is_done IS NOT true AND NOT (is_deleted AND coalesce(remote_id, '') IN ('', '0'))
)
SELECT *, row_number() OVER (ORDER BY state = 'requeued', queue_id) AS place_no
FROM judged WHERE state IN ('waiting', 'requeued')
UNION ALL
SELECT *, NULL FROM judged WHERE state IN ('superseded', 'held')
