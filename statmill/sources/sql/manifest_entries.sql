SELECT
    directory,
    entry.key AS name,
    entry.value ->> 'hash' AS hash,
    CASE WHEN regexp_full_match(entry.value ->> 'size', ' *[+-]?[0-9]+ *')
         THEN try_cast(entry.value ->> 'size' AS BIGINT) END AS size,
    try_strptime(entry.value ->> 'last_modified', '%m/%d/%Y %I:%M %p') AS last_modified
FROM
    (SELECT directory, (CASE WHEN json_valid(body) THEN body END) -> 'files' AS files FROM sync_states),
    json_each(files) AS entry
WHERE json_type(files) = 'OBJECT'
QUALIFY entry.id = max(entry.id) OVER (PARTITION BY directory, entry.key)
