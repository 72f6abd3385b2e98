SELECT
    md5(content) AS hash,
    octet_length(content) AS size,
    count(*) AS n_copies,
    min(object_key) AS first_key,
    octet_length(content) * (count(*) - 1) AS wasted_bytes
FROM store_objects
WHERE octet_length(content) > 0
GROUP BY content
HAVING count(*) > 1
