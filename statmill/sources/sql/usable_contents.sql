SELECT DISTINCT *, directory || name AS object_key, octet_length(content) AS size, md5(content) AS hash
FROM downloads
WHERE http_status < 400 AND octet_length(content) > 0
