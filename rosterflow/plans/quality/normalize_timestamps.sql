WITH shapes AS (
    SELECT entry_id, date_text,
           CASE WHEN date_text SIMILAR TO '\d+' THEN 'epoch'
                WHEN date_text SIMILAR TO '\d{4}-?\d{2}-?\d{2}([Tt]\d{2}:?\d{2}:?\d{2}(\.\d+)?([Zz]|[+-]\d{2}:?\d{2}))?'
                    THEN 'unchanged'
                ELSE 'parsed' END AS shape,
           CASE WHEN date_text SIMILAR TO '\d+' THEN try_cast(date_text AS DOUBLE)
                WHEN date_text SIMILAR TO '\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d'
                    THEN epoch(try_strptime(replace(date_text, 'T', ' '), '%Y-%m-%d %H:%M:%S'))
                WHEN date_text SIMILAR TO '\d\d/\d\d/\d{4}' THEN epoch(try_strptime(date_text, '%m/%d/%Y'))
                WHEN date_text SIMILAR TO '\d\d [A-Z][a-z]{2} \d{4} \d\d:\d\d:\d\d [+-]([01]\d|2[0-3])[0-5]\d'
                    THEN epoch(try_strptime(date_text, '%d %b %Y %H:%M:%S %z')) END AS seconds
    FROM feed_entries WHERE date_text IS NOT NULL
), written AS (
    SELECT *, CASE WHEN shape = 'unchanged' THEN date_text
                   WHEN seconds BETWEEN -62135596800 AND 253402300799
                       THEN strftime(make_timestamp(seconds::BIGINT * 1000000), '%Y-%m-%dT%H:%M:%S+00:00')
              END AS normalized
    FROM shapes
)
SELECT entry_id, if(normalized IS NULL, 'rejected', shape) AS form, normalized
FROM written
