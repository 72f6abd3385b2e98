-- uses: sync_resume_after_stop
SELECT object_key, 'written' AS status, NULL::VARCHAR AS error, size, hash FROM sync_resume_after_stop
