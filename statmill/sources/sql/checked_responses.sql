SELECT
    *,
    CASE WHEN http_status IS NULL OR http_status >= 400 THEN 'request_failed'
         WHEN document IS NULL THEN 'not_json'
         WHEN items IS NULL THEN 'no_record_list'
         WHEN len(items) = 0 THEN 'empty'
         WHEN len(items) > len([
             item FOR item IN items
             IF json_exists(item, '$.date') AND json_exists(item, '$.value')
                 AND json_exists(item, '$.country.value')]) THEN 'missing_key'
         ELSE 'ok' END AS verdict,
    CASE WHEN regexp_full_match(document ->> '$[0].pages', ' *[+-]?[0-9]+ *')
         THEN try_cast(document ->> '$[0].pages' AS INTEGER) END AS expected_pages
FROM (
    SELECT
        *,
        CASE WHEN json_type(document, '$[1]') = 'ARRAY'
             THEN json_extract(document, '$[1][*]') END AS items
    FROM (
        SELECT DISTINCT *, CASE WHEN http_status < 400 AND json_valid(body) THEN body END AS document
        FROM api_responses
    )
)
