SELECT to_timestamp(floor(epoch(modified_at) / 3600) * 3600) AS hour_start, entity_table,
       count(DISTINCT log_id) AS changes, count(DISTINCT entity_id) AS entities
FROM change_log
WHERE modified_at IS NOT NULL
GROUP BY hour_start, entity_table
