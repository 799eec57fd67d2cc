-- uses: graded
SELECT reading_id, reading_ts, g.region_name, crop_type, sensor_id, farm_id,
       soil_moisture_pct, temperature_c, humidity_pct, dashboard_severity AS severity
FROM graded
JOIN farm_regions g USING (region_id)
WHERE anomaly_flag = 1
ORDER BY reading_ts DESC NULLS LAST, reading_id DESC, g.region_name, crop_type, sensor_id, farm_id,
         soil_moisture_pct, temperature_c, humidity_pct
LIMIT 20
