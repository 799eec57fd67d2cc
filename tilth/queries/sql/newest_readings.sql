-- uses: readings
SELECT reading_id, reading_ts, farm_id, crop_type, soil_moisture_pct, temperature_c, anomaly_flag
FROM readings
ORDER BY reading_ts DESC NULLS LAST, reading_id DESC, farm_id, crop_type, soil_moisture_pct, temperature_c, anomaly_flag
LIMIT 10
