-- uses: parsed_snapshots
SELECT
    object_key, indicator, country_code, last_modified, is_newest,
    CASE WHEN regexp_full_match(item ->> 'year', ' *[+-]?[0-9]+ *')
         THEN try_cast(item ->> 'year' AS INTEGER) END AS year,
    CASE WHEN regexp_full_match(item ->> 'value', ' *[+-]?[0-9]+ *')
         THEN try_cast(item ->> 'value' AS BIGINT) END AS value,
    trim(item ->> 'country', ' ') AS country
FROM (SELECT *, unnest(items) AS item FROM parsed_snapshots)
