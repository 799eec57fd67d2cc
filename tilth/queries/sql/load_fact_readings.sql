-- uses: enriched
SELECT msg_id,
       (SELECT coalesce(max(reading_id), 0) FROM sensor_readings) + row_number() OVER (ORDER BY msg_id) AS reading_id,
       * EXCLUDE (msg_id, src_row, ingested_at), ingested_at
FROM enriched
WHERE msg_id IS NOT NULL
