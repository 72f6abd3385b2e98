-- uses: manifest_entries
SELECT
    object_key,
    directory,
    CASE WHEN content IS NULL THEN 'missing'
         WHEN directory IS NULL THEN 'stray'
         ELSE 'altered' END AS problem,
    hash AS manifest_hash,
    md5(content) AS content_hash
FROM (SELECT directory || name AS object_key, directory, hash FROM manifest_entries)
FULL JOIN store_objects USING (object_key)
WHERE (hash = md5(content)) IS NOT TRUE
