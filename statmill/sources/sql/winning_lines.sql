-- uses: keyed_lines
SELECT *
FROM keyed_lines
QUALIFY 1 = row_number() OVER (
    PARTITION BY series_id, year, period
    ORDER BY released_at DESC, received_at DESC NULLS LAST, value DESC NULLS LAST)
