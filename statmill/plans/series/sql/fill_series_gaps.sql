-- uses: points
SELECT
    series_id,
    (missing // 4)::INTEGER AS year,
    'Q0' || (missing % 4 + 1) AS period,
    (next_no - quarter_no - 1)::INTEGER AS gap_length,
    value AS carried,
    round(value + (next_value - value) * (missing - quarter_no) / (next_no - quarter_no), 9) AS interpolated
FROM (
    SELECT *, unnest(range(quarter_no + 1, next_no)) AS missing
    FROM (
        SELECT *, lead(quarter_no) OVER series AS next_no, lead(value) OVER series AS next_value
        FROM points
        WINDOW series AS (PARTITION BY series_id ORDER BY quarter_no)
    )
)
