SELECT entry_id, if(contains(entry_id, '/'), string_split(entry_id, '/')[-1], NULL) AS short_id,
       [link.href FOR link IN links IF link.rel = 'self'][1] AS self_url,
       [link.href FOR link IN links IF link.rel = 'edit'][1] AS edit_url,
       [link.href FOR link IN links IF link.rel = 'alternate'][1] AS alternate_url,
       [link.href FOR link IN links IF link.rel = 'license'][1] AS license_url,
       [link.href FOR link IN links IF link.rel = 'thumbnail'][1] AS thumbnail_url,
       [link.href FOR link IN links IF link.rel = 'preview'][1] AS preview_url
FROM feed_entries
