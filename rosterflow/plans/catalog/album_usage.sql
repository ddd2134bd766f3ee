WITH photo AS (
    SELECT * FROM feed_entries WHERE kind = 'photo'
), subjects AS (
    SELECT entry_id AS album_id, entry_id FROM feed_entries WHERE kind = 'album'
    UNION ALL
    SELECT parent_id, entry_id FROM photo
), usage AS (
    SELECT a.entry_id AS album_id, a.owner,
           (SELECT count(*) FROM photo WHERE parent_id = a.entry_id) AS photos,
           (SELECT count(*) FROM subjects s JOIN feed_entries c ON c.parent_id = s.entry_id
            WHERE c.kind = 'comment' AND s.album_id = a.entry_id) AS comments,
           (SELECT coalesce(sum(size_bytes), 0) FROM photo WHERE parent_id = a.entry_id)::BIGINT AS bytes_used,
           (SELECT coalesce(sum(size_bytes), 0) FROM photo WHERE owner = a.owner)::BIGINT AS owner_bytes
    FROM feed_entries a WHERE kind = 'album'
)
SELECT album_id, owner, photos, comments, bytes_used, greatest(25 - photos, 0) AS photos_remaining, owner_bytes,
       owner_bytes > 100000000 AS over_quota
FROM usage
