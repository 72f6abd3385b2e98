-- uses: wanted_files, manifest_entries
SELECT
    listed.directory, listed.name, listed.size,
    CASE WHEN known.name IS NULL THEN 'new'
         WHEN listed.size = known.size AND listed.last_modified = known.last_modified THEN 'same'
         ELSE 'changed' END AS reason
FROM wanted_files AS listed
LEFT JOIN manifest_entries AS known ON known.directory = listed.directory AND known.name = listed.name
