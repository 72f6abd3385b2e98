-- uses: listed_files, usable_contents
SELECT page_id, name, directory, fetched_at AS listed_at
FROM listed_files AS listed
WHERE wanted AND NOT EXISTS (
    SELECT 1
    FROM usable_contents AS served
    WHERE served.page_id = listed.page_id AND served.name = listed.name
        AND served.fetched_at BETWEEN listed.fetched_at AND listed.fetched_at + INTERVAL 15 MINUTE
)
