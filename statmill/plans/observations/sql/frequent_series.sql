-- uses: published_lines
SELECT series_id, count(*) AS approx_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM published_lines
WHERE series_id <> ''
GROUP BY series_id
QUALIFY approx_rows * 100 >= total_rows
