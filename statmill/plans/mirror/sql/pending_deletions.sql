-- uses: manifest_entries, wanted_files
SELECT *
FROM manifest_entries
ANTI JOIN wanted_files USING (directory, name)
WHERE directory IN (SELECT directory FROM wanted_files)
