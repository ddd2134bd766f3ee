WITH RECURSIVE keys AS (
    SELECT contact_id, 'email' AS sort, lower(trim(email, ' ')) AS key FROM emails WHERE contains(email, '@')
    UNION
    SELECT contact_id, 'phone', regexp_replace(phone, '[^0-9]', '', 'g') AS digits FROM phones WHERE length(digits) >= 7
), held AS (
    SELECT keys.* FROM keys JOIN contacts USING (contact_id)
    WHERE contact_type = 'Individual' AND NOT is_deleted
    QUALIFY count(*) OVER (PARTITION BY sort, key) BETWEEN 2 AND 20
), links AS (
    SELECT DISTINCT a.contact_id, b.contact_id AS other FROM held a JOIN held b USING (sort, key)
), reached AS (
    SELECT * FROM links
    UNION
    SELECT reached.contact_id, links.other FROM reached JOIN links ON reached.other = links.contact_id
)
SELECT contact_id, min(other) AS cluster_id, count(*) AS cluster_size
FROM reached
GROUP BY contact_id
