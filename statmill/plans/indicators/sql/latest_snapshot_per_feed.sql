-- uses: parsed_snapshots
SELECT
    indicator, country_code, object_key, last_modified, len(items)::INTEGER AS n_records,
    count(*) OVER (PARTITION BY indicator, country_code) AS n_snapshots
FROM parsed_snapshots
QUALIFY is_newest
