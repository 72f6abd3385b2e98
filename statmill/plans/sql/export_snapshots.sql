-- uses: ingest_snapshots
SELECT object_key, 'written' AS status, NULL::VARCHAR AS error, count(*)::INTEGER AS n_records
FROM ingest_snapshots
GROUP BY object_key
