-- uses: readings
-- Each sensor's current reading.
FROM readings
WHERE sensor_id IS NOT NULL AND reading_ts IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY sensor_id
    ORDER BY reading_ts DESC, reading_id DESC, soil_moisture_pct DESC NULLS LAST, region_id DESC NULLS LAST
) = 1
