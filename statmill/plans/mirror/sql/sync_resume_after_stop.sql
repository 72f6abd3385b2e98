-- uses: synced_objects
SELECT object_key, octet_length(content) AS size, md5(content) AS hash FROM synced_objects
