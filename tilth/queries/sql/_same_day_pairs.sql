-- uses: readings slots
-- Each reading of a listed region beside every slot of its region and day.
SELECT reading_ts, g.region_name, crop_type,
       r.temperature_c AS sensor_temp, s.temperature_c AS api_temp,
       r.humidity_pct AS sensor_humidity, s.humidity_pct AS api_humidity,
       r.rainfall_mm AS sensor_rainfall, s.rainfall_mm AS api_rainfall_hourly, wind_speed_ms
FROM readings r
JOIN farm_regions g USING (region_id)
LEFT JOIN (SELECT *, fetch_ts::DATE AS reading_date FROM slots) s USING (region_id, reading_date)
