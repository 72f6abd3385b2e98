-- uses: keyed_lines
SELECT series_id, year, period, value, released_at
FROM keyed_lines
WHERE released_at <= TIMESTAMP '2025-06-01'
    AND (received_at IS NULL OR received_at <= TIMESTAMP '2025-06-01')
QUALIFY 1 = row_number() OVER (
    PARTITION BY series_id, year, period
    ORDER BY released_at DESC, received_at DESC NULLS LAST, value DESC NULLS LAST)
