-- uses: published_lines
SELECT series_id, year, period, value, footnote_codes, trim(file_name, ' ') AS file_name, released_at
FROM published_lines
