-- uses: sync_mirror, listed_file_actions, usable_contents
SELECT object_key, content
FROM store_objects
WHERE object_key NOT IN (SELECT directory || name FROM sync_mirror WHERE action IN ('updated', 'deleted'))
UNION ALL
SELECT object_key, content
FROM usable_contents
WHERE download_id IN (SELECT download_id FROM listed_file_actions WHERE action IN ('added', 'updated'))
