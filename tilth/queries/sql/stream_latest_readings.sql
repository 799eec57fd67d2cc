-- uses: latest
SELECT reading_id, farm_id, sensor_id, crop_type, rg_region_name AS region_name, reading_ts, soil_moisture_pct,
       temperature_c, humidity_pct, ndvi_index, anomaly_flag, irrigation_type, fertilizer_type
FROM latest
