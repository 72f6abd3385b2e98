-- uses: keyed_lines
SELECT
    series_id, year, period, last(value ORDER BY released_at, received_at, value NULLS FIRST) AS value,
    max(released_at) AS released_at, count(DISTINCT released_at) AS n_releases
FROM keyed_lines
WHERE received_at IS NOT NULL
GROUP BY series_id, year, period
