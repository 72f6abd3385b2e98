-- uses: usable_contents
WITH RECURSIVE
holdings AS (
    SELECT object_key, sha256(content) AS held FROM store_objects WHERE octet_length(content) > 0
    UNION
    SELECT object_key, sha256(content) FROM usable_contents
),
links AS MATERIALIZED (
    SELECT DISTINCT a.object_key, b.object_key AS linked FROM holdings AS a JOIN holdings AS b USING (held)
),
reached AS (
    SELECT object_key, object_key AS origin FROM links GROUP BY object_key HAVING min(linked) = object_key
    UNION
    SELECT linked, origin FROM reached JOIN links USING (object_key)
)
SELECT object_key, min(origin) AS group_key, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY object_key
