-- uses: compared_downloads
SELECT
    day,
    count(*) AS n_attempts,
    count(size) AS n_usable,
    coalesce(sum(size), 0)::BIGINT AS total_bytes,
    count(*) FILTER (redundant) AS n_redundant,
    coalesce(sum(size) FILTER (redundant), 0)::BIGINT AS redundant_bytes
FROM (SELECT DISTINCT download_id, fetched_at::DATE AS day FROM downloads)
LEFT JOIN compared_downloads USING (download_id)
GROUP BY day
