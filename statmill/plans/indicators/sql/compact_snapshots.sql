SELECT
    object_key, indicator, country_code, last_modified AS valid_from,
    lead(last_modified) OVER kept AS valid_to,
    coalesce(lead(snapshot_no) OVER kept, feed_size + 1) - snapshot_no AS n_snapshots
FROM (
    SELECT
        *, row_number() OVER feed AS snapshot_no,
        count(*) OVER (PARTITION BY indicator, country_code) AS feed_size
    FROM snapshot_files
    WINDOW feed AS (PARTITION BY indicator, country_code ORDER BY last_modified, object_key)
    QUALIFY body IS DISTINCT FROM lag(body) OVER feed
)
WINDOW kept AS (PARTITION BY indicator, country_code ORDER BY snapshot_no)
