-- uses: compared_downloads
SELECT
    directory, name, version::INTEGER AS version, hash, size,
    min(fetched_at) AS valid_from,
    lead(min(fetched_at)) OVER (PARTITION BY directory, name ORDER BY version) AS valid_to,
    count(*) AS n_downloads
FROM (
    SELECT
        *,
        count(*) FILTER (NOT redundant) OVER (
            PARTITION BY directory, name ORDER BY fetched_at, download_id) AS version
    FROM compared_downloads
)
GROUP BY directory, name, version, hash, size
