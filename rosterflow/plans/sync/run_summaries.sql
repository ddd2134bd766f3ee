WITH answers AS (
    SELECT DISTINCT response_id, run_no, method, coalesce(status BETWEEN 100 AND 299, false) AS ok
    FROM http_responses WHERE run_no IS NOT NULL
), runs AS (
    SELECT run_no,
           count(*) FILTER (ok AND method = 'POST') AS created,
           count(*) FILTER (ok AND method = 'PUT') AS updated,
           count(*) FILTER (ok AND method = 'DELETE') AS deleted,
           count(*) FILTER (ok) AS processed,
           count(*) FILTER (NOT ok) AS failed
    FROM answers GROUP BY run_no
)
SELECT *, (sum(processed) OVER (ORDER BY run_no))::BIGINT AS processed_total,
       if(processed = 0, 'Nothing needed to be synchronized.',
          format('{} contact(s) created. {} contact(s) updated. {} contact(s) deleted.', created, updated, deleted))
           AS message
FROM runs
