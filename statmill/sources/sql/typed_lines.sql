SELECT
    trim(series_id, ' ') AS series_id,
    CASE WHEN regexp_full_match(year, ' *[+-]?[0-9]+ *') THEN try_cast(year AS INTEGER) END AS year,
    trim(period, ' ') AS period,
    CASE WHEN regexp_full_match(value, ' *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN) *')
         THEN try_cast(trim(value, ' ') AS DOUBLE) END AS value,
    trim(value, ' ') AS value_text,
    trim(footnote_codes, ' ') AS footnote_codes,
    file_name,
    released_at,
    received_at
FROM (SELECT * FROM observations UNION ALL BY NAME SELECT * FROM observation_updates)
