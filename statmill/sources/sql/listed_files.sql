SELECT
    page_id, directory, fetched_at, name,
    regexp_extract(line, '(?i)<a href="([^"]*)"', 1) AS uri,
    try_cast(regexp_extract(line, '(?i)(?:^|\s)([+-]?[0-9]+)\s*<a ', 1) AS BIGINT) AS size,
    try_strptime(regexp_replace(regexp_extract(line, '\d+/\d+/\d{4} +\d+:\d\d +[AP]M'), ' +', ' ', 'g'),
                 '%m/%d/%Y %I:%M %p') AS last_modified,
    regexp_matches(name, '\.(txt|Current|AllData)$') AS wanted
FROM (
    SELECT *, replace(regexp_extract(line, '(?i)<a [^>]*>(.*?)</a>', 1), '&amp;', '&') AS name
    FROM (
        SELECT *, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
        FROM (
            SELECT
                page_id, directory, fetched_at,
                regexp_split_to_array(regexp_extract(html, '(?is)<pre>(.*?)</pre>', 1), '(?i)<br>') AS lines
            FROM listing_pages
            WHERE http_status < 400
        )
    )
)
WHERE name NOT IN ('', '[To Parent Directory]')
QUALIFY line_no = max(line_no) OVER (PARTITION BY page_id, name)
