-- uses: readings enriched
WITH winners AS (
    FROM enriched
    WHERE msg_id IS NOT NULL AND sensor_id IS NOT NULL AND reading_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sensor_id, reading_ts ORDER BY ingested_at DESC, msg_id DESC) = 1
)
SELECT sensor_id, reading_ts, farm_id, soil_moisture_pct, temperature_c, humidity_pct, ingested_at, merge_action
FROM (
    SELECT *, 'kept' AS merge_action FROM readings ANTI JOIN winners USING (sensor_id, reading_ts)
    UNION ALL BY NAME
    SELECT *, 'updated' AS merge_action FROM winners SEMI JOIN readings USING (sensor_id, reading_ts)
    UNION ALL BY NAME
    SELECT *, 'inserted' AS merge_action FROM winners ANTI JOIN readings USING (sensor_id, reading_ts)
)
