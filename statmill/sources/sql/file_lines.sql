-- uses: file_versions
SELECT
    side,
    object_key,
    trim(series_id, ' ') AS series_id,
    CASE WHEN regexp_full_match(year, ' *[+-]?[0-9]+ *') THEN try_cast(year AS INTEGER) END AS year,
    trim(period, ' ') AS period,
    CASE WHEN regexp_full_match(value, ' *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN) *')
         THEN try_cast(trim(value, ' ') AS DOUBLE) END AS value,
    trim(footnote_codes, ' ') AS footnote_codes
FROM (
    SELECT
        side,
        object_key,
        split(line, chr(9)) AS fields,
        nullif(fields[list_position(names, 'series_id')], '') AS series_id,
        fields[list_position(names, 'year')] AS year,
        nullif(fields[list_position(names, 'period')], '') AS period,
        fields[list_position(names, 'value')] AS value,
        nullif(fields[list_position(names, 'footnote_codes')], '') AS footnote_codes
    FROM (SELECT side, object_key, names, unnest(lines[2:]) AS line FROM file_versions WHERE NOT rejected)
    WHERE line <> ''
)
