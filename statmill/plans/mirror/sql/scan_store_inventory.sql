SELECT
    object_key,
    regexp_replace(object_key, '[^/]*$', '') AS directory,
    regexp_extract(object_key, '[^/]*$') AS name,
    octet_length(content) AS size,
    md5(content) AS hash,
    trim(etag, '"') AS etag,
    trim(etag, '"') = md5(content) AS etag_matches,
    last_modified
FROM store_objects
