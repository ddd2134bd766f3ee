WITH fields AS (
    SELECT entry_id, unnest([3, 2, 1]) AS weight,
           regexp_extract_all(coalesce(unnest([title, summary, content]), ''), '[\p{L}\p{Nd}]+') AS words
    FROM feed_entries
), words AS (
    SELECT entry_id, weight, lower(unnest(words)) AS word, lower(unnest(words[2:])) AS next_word FROM fields
), lengths AS (
    SELECT entry_id, sum(weight) AS length FROM words GROUP BY entry_id
), corpus AS (
    SELECT count(*) AS size, (SELECT sum(length) FROM lengths) / count(*) AS mean_length FROM feed_entries
), frequencies AS (
    SELECT entry_id, sum(weight) AS frequency, count(*) OVER (PARTITION BY word) AS holders
    FROM words
    WHERE word = 'garden' OR (word = 'winter' AND next_word = 'market')
    GROUP BY entry_id, word
), scores AS (
    SELECT entry_id, count(*)::INT AS matched_terms,
           round(sum(
               ln(1 + (size - holders + 0.5) / (holders + 0.5))
               * 2.2 * frequency / (frequency + 1.2 * (0.25 + 0.75 * length / mean_length))
           ), 6) AS score
    FROM frequencies JOIN lengths USING (entry_id), corpus
    GROUP BY entry_id
)
SELECT entry_id, kind, title, matched_terms, score, row_number() OVER (ORDER BY score DESC, entry_id) AS result_no
FROM scores JOIN feed_entries USING (entry_id)
