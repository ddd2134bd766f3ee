WITH windowed AS (
    SELECT status, to_timestamp((floor(epoch(received_at) / 3600) - unnest([0, 1, 2])) * 3600) AS window_start
    FROM (SELECT DISTINCT * FROM http_responses WHERE queue_id IS NOT NULL)
)
SELECT window_start, count(*) AS responses,
       count(*) FILTER (status BETWEEN 100 AND 299) AS successes,
       count(*) FILTER (status BETWEEN 400 AND 499) AS refused,
       count(*) FILTER (status BETWEEN 500 AND 599 OR status IS NULL) AS unavailable,
       (responses - successes) / responses AS failure_rate,
       unavailable > responses / 2 AS outage
FROM windowed
GROUP BY window_start
