-- uses: typed_lines
SELECT series_id, year, period, value, footnote_codes, released_at, received_at
FROM typed_lines
WHERE received_at IS NOT NULL
