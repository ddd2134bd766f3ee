WITH listed AS (
    SELECT entry_id, generate_subscripts(links, 1)::INT AS link_no, unnest(links) AS link FROM feed_entries
), peeled AS (
    SELECT entry_id, link_no,
           if(link.href SIMILAR TO '(?s)[Hh][Tt][Tt][Pp][Ss]?://.*', regexp_replace(link.href, '^\w+://', ''), NULL)
               AS rest,
           split_part(rest, '#', 1) AS before_fragment,
           split_part(before_fragment, '?', 1) AS before_query,
           split_part(before_query, '/', 1) AS authority,
           regexp_replace(authority, '^[^@]*@', '') AS address
    FROM listed
    WHERE link.rel IN ('alternate', 'related', 'license') AND link.href IS NOT NULL
), parts AS (
    SELECT entry_id, link_no, rest IS NOT NULL AS is_web,
           nullif(regexp_extract(authority, '^([^@]*)@', 1), '') AS user_info,
           nullif(split_part(address, ':', 1), '') AS host,
           nullif(regexp_extract(address, '(?s):(.*)', 1), '') AS port,
           nullif(regexp_extract(before_query, '(?s)/.*'), '') AS path,
           nullif(regexp_extract(before_fragment, '(?s)\?(.*)', 1), '') AS query,
           nullif(regexp_extract(rest, '(?s)#(.*)', 1), '') AS fragment,
           '([A-Za-z0-9\-_.!~*''()\[\];/?:@&=+$,]|%[0-9A-Fa-f]{2})*' AS allowed
    FROM peeled
)
SELECT * EXCLUDE (is_web, allowed),
       CASE WHEN NOT is_web THEN 'scheme'
            WHEN user_info NOT SIMILAR TO allowed THEN 'user_info'
            WHEN coalesce(host, '') NOT SIMILAR TO '[A-Za-z0-9-]{1,63}(\.[A-Za-z0-9-]{1,63})*' THEN 'host'
            WHEN port NOT SIMILAR TO '\d+' OR try_cast(port AS DOUBLE) NOT BETWEEN 1 AND 65535 THEN 'port'
            WHEN path NOT SIMILAR TO allowed THEN 'path'
            WHEN query NOT SIMILAR TO allowed THEN 'query'
            WHEN fragment NOT SIMILAR TO allowed THEN 'fragment' END AS problem
FROM parts
