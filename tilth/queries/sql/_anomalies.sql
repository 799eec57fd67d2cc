-- uses: graded
-- The flagged readings of listed regions.
SELECT reading_id, reading_ts, g.region_name, crop_type, sensor_id, farm_id,
       soil_moisture_pct, temperature_c, humidity_pct, anomaly_moisture, anomaly_temp, anomaly_humidity,
       view_severity AS severity
FROM graded
JOIN farm_regions g USING (region_id)
WHERE anomaly_flag = 1
