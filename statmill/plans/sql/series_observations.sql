-- uses: published_lines
SELECT series_id, year, period, value
FROM published_lines
WHERE series_id = 'PRS30006032' AND period = 'Q01'
