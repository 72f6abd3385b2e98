-- uses: keyed_lines
SELECT
    year, period, count(*) AS n_keys, count(revision) AS n_revised,
    round(avg(revision), 9) AS mean_revision, avg(abs(revision)) AS mean_abs_revision,
    max(abs(revision)) AS max_abs_revision
FROM (
    SELECT
        year, period,
        nullif(round(
            last(value ORDER BY released_at, received_at NULLS FIRST, value)
            - last(value ORDER BY released_at DESC, received_at NULLS FIRST, value), 6), 0) AS revision
    FROM keyed_lines
    WHERE value IS NOT NULL
    GROUP BY series_id, year, period
)
GROUP BY year, period
