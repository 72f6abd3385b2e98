SELECT
    * EXCLUDE (items),
    CASE WHEN len([item FOR item IN items IF json_type(item) = 'OBJECT']) = len(items)
         THEN items END AS items,
    1 = row_number() OVER (
        PARTITION BY indicator, country_code ORDER BY last_modified DESC, object_key DESC) AS is_newest
FROM (
    SELECT *, CASE WHEN json_type(document) = 'ARRAY' THEN json_extract(document, '$[*]') END AS items
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS document FROM snapshot_files)
)
