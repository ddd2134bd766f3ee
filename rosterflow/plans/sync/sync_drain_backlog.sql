WITH batched AS (
    SELECT *, (row_number() OVER (ORDER BY queue_id) - 1) // ((count(*) OVER () + 4) // 5) + 1 AS run_no
    FROM sync_queue
), sent AS (
    SELECT *, count(*) OVER (PARTITION BY run_no, contact_id) AS rows_taken
    FROM batched
    QUALIFY queue_id = max(queue_id) OVER (PARTITION BY run_no, contact_id)
), judged AS (
    -- The last create or delete of an earlier run overrides the row's own id. Before the first of them rows act
    -- on their own ids; from then on a contact has an id exactly if its previous sent row was live.
    SELECT *, if(coalesce(bool_or(is_deleted = own_id) OVER earlier, false), NOT lag(is_deleted) OVER runs, own_id)
              AS has_id
    FROM (SELECT *, coalesce(remote_id, '') NOT IN ('', '0') AS own_id FROM sent)
    WINDOW runs AS (PARTITION BY contact_id ORDER BY run_no),
           earlier AS (PARTITION BY contact_id ORDER BY run_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), runs AS (
    SELECT run_no,
           count(*) FILTER (NOT is_deleted AND NOT has_id) AS created,
           count(*) FILTER (NOT is_deleted AND has_id) AS updated,
           count(*) FILTER (is_deleted AND has_id) AS deleted,
           sum(rows_taken)::BIGINT AS processed
    FROM judged GROUP BY run_no
)
SELECT *, (sum(processed) OVER (ORDER BY run_no))::BIGINT AS processed_total,
       (sum(processed) OVER () - sum(processed) OVER (ORDER BY run_no))::BIGINT AS remaining
FROM runs
