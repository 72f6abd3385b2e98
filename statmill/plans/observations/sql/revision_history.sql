-- uses: keyed_lines
WITH releases AS (
    SELECT *
    FROM keyed_lines
    QUALIFY 1 = row_number() OVER (
        PARTITION BY series_id, year, period, released_at
        ORDER BY received_at DESC NULLS LAST, value DESC NULLS LAST)
),
changes AS (
    SELECT *
    FROM releases
    WINDOW figure AS (PARTITION BY series_id, year, period ORDER BY released_at)
    QUALIFY row_number() OVER figure = 1 OR value IS DISTINCT FROM lag(value) OVER figure
)
SELECT
    series_id, year, period, (row_number() OVER versions)::INTEGER AS version, value,
    released_at AS valid_from, lead(released_at) OVER versions AS valid_to
FROM changes
WINDOW versions AS (PARTITION BY series_id, year, period ORDER BY released_at)
