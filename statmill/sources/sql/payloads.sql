-- uses: usable_contents
SELECT page_id, name, download_id, hash, content
FROM usable_contents
QUALIFY download_id = max(download_id) OVER (PARTITION BY page_id, name)
