-- uses: manifest_entries, sync_mirror, wanted_files, payloads
SELECT *
FROM manifest_entries
ANTI JOIN (SELECT * FROM sync_mirror WHERE action <> 'skipped') USING (directory, name)
UNION ALL
SELECT directory, name, hash, size, last_modified FROM wanted_files JOIN payloads USING (page_id, name)
