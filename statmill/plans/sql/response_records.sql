-- uses: checked_responses
SELECT
    response_id, item_no::INTEGER AS position, indicator, country_code, requested_at,
    CASE WHEN regexp_full_match(item ->> 'date', ' *[+-]?[0-9]+ *')
         THEN try_cast(item ->> 'date' AS INTEGER) END AS year,
    CASE WHEN regexp_full_match(item ->> 'value', ' *[+-]?[0-9]+ *')
         THEN try_cast(item ->> 'value' AS BIGINT) END AS value,
    trim(item ->> '$.country.value', ' ') AS country
FROM (
    SELECT *, unnest(items) AS item, generate_subscripts(items, 1) AS item_no
    FROM checked_responses
    WHERE verdict = 'ok'
)
