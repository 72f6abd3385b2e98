-- uses: winning_lines, keyed_lines
SELECT
    series_id, year, period, value, released_at,
    CASE WHEN in_base IS NULL THEN 'inserted'
         WHEN received_at IS NULL THEN 'base'
         ELSE 'updated' END AS origin
FROM winning_lines
LEFT JOIN (
    SELECT DISTINCT series_id, year, period, true AS in_base FROM keyed_lines WHERE received_at IS NULL
) USING (series_id, year, period)
