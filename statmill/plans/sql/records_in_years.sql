-- uses: load_snapshot_records
SELECT * FROM load_snapshot_records WHERE year BETWEEN 2013 AND 2018
