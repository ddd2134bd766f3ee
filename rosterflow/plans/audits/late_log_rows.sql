WITH marked AS (
    SELECT log_id, entity_id AS contact_id, modified_at,
           max(modified_at) OVER (ORDER BY log_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
    FROM (SELECT DISTINCT * FROM change_log WHERE entity_table = 'contact' AND modified_at IS NOT NULL)
)
SELECT *, (epoch_us(mark) - epoch_us(modified_at)) // 1000000 AS delay_seconds, delay_seconds < 3600 AS caught
FROM marked
WHERE modified_at <= mark
