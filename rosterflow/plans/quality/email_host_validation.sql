WITH hosts AS (
    SELECT email_id, string_split(email, '@')[-1] AS host, string_split(host, '.') AS labels,
           '((25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){3}(25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)' AS ipv4
    FROM emails WHERE contains(email, '@')
), facts AS (
    SELECT *, regexp_replace(host, ':' || ipv4 || '$', ':0:0') AS hex,
           len([l FOR l IN labels IF l NOT SIMILAR TO '[A-Za-z0-9-]{1,63}']) = 0 AS all_good
    FROM hosts
), judged AS (
    SELECT *,
           CASE WHEN host SIMILAR TO ipv4 THEN 'ipv4'
                WHEN hex SIMILAR TO '([[:xdigit:]]{1,4}:){7}[[:xdigit:]]{1,4}' THEN 'ipv6'
                WHEN hex SIMILAR TO
                     '([[:xdigit:]]{1,4}(:[[:xdigit:]]{1,4})*)?::([[:xdigit:]]{1,4}(:[[:xdigit:]]{1,4})*)?'
                     AND len(regexp_extract_all(hex, '[^:]+')) <= 7 THEN 'ipv6' END AS address,
           CASE WHEN len(labels) < 2 OR length(host) NOT BETWEEN 4 AND 254 THEN 'length'
                WHEN labels[-1] NOT SIMILAR TO '(?i)com|net|org|edu|gov|info' THEN 'tld'
                WHEN len([l FOR l IN labels IF l[1] = '-' OR l[-1] = '-' OR l[3:4] = '--']) > 0 THEN 'dash'
                WHEN NOT all_good THEN 'label' END AS problem
    FROM facts
)
SELECT email_id, host, coalesce(address, if(problem IS NULL, 'dns', if(all_good, 'local', 'invalid'))) AS host_class,
       if(address IS NULL, problem, NULL) AS reason
FROM judged
