-- uses: usable_contents
SELECT
    *,
    content IS NOT DISTINCT FROM lag(content) OVER (
        PARTITION BY directory, name ORDER BY fetched_at, download_id) AS redundant
FROM usable_contents
