SELECT
    window_start,
    count(*) AS n_attempts,
    count(*) FILTER (http_status IS NULL OR http_status >= 400) AS n_failed,
    count(*) FILTER (http_status = 403) AS n_forbidden,
    count(*) FILTER (http_status < 400 AND coalesce(octet_length(content), 0) = 0) AS n_empty,
    coalesce(sum(octet_length(content)) FILTER (http_status < 400), 0)::BIGINT AS total_bytes
FROM (
    SELECT
        *,
        time_bucket(INTERVAL 15 MINUTE, fetched_at) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM (SELECT DISTINCT * FROM downloads)
)
GROUP BY window_start
