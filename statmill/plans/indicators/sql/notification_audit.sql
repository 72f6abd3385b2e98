SELECT
    object_key,
    count(DISTINCT message_id) AS n_messages,
    count(message_id) AS n_deliveries,
    min(received_at) AS first_received_at,
    CASE WHEN count(indicator) = 0 THEN 'no_object'
         WHEN count(message_id) = 0 THEN 'unannounced'
         WHEN count(message_id) > 1 THEN 'repeated'
         ELSE 'once' END AS status
FROM (
    SELECT DISTINCT object_key, message_id, received_at
    FROM queue_messages
    WHERE event_name = 'created' AND object_key IS NOT NULL
)
FULL JOIN snapshot_files USING (object_key)
GROUP BY object_key
