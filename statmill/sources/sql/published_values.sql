-- uses: keyed_lines
SELECT series_id, year, period, value, released_at
FROM keyed_lines
WHERE received_at IS NULL AND value IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY series_id, year, period ORDER BY released_at DESC, value DESC)
