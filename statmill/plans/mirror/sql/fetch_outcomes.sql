-- uses: listed_files, payloads
SELECT
    page_id,
    name,
    coalesce(n_tries, 0) AS n_attempts,
    CASE WHEN n_tries IS NULL THEN 'not_tried'
         WHEN n_answers = 0 THEN 'failed'
         WHEN hash IS NULL THEN 'empty'
         WHEN listed_files.size <> octet_length(content) THEN 'size_mismatch'
         ELSE 'fetched' END AS outcome,
    octet_length(content) AS size,
    hash
FROM listed_files
LEFT JOIN payloads USING (page_id, name)
LEFT JOIN (
    SELECT
        page_id, name, count(DISTINCT download_id) AS n_tries,
        count(*) FILTER (http_status < 400) AS n_answers
    FROM downloads
    GROUP BY page_id, name
) USING (page_id, name)
WHERE wanted
