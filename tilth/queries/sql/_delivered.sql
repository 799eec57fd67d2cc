-- uses: json_lines
-- The readings on the good lines of the loads that have at most two bad ones.
SELECT line_id, load_id, (doc ->> 'reading_id')::BIGINT AS reading_id,
       doc ->> 'farm_id' AS farm_id, doc ->> 'sensor_id' AS sensor_id, doc ->> 'crop_type' AS crop_type,
       (doc ->> 'region_id')::BIGINT AS region_id, doc ->> 'region_name' AS region_name,
       try_strptime(doc ->> 'reading_ts', '%Y-%m-%d %H:%M:%S UTC') AS reading_ts,
       (doc ->> 'soil_moisture_pct')::DOUBLE AS soil_moisture_pct, (doc ->> 'soil_ph')::DOUBLE AS soil_ph,
       (doc ->> 'temperature_c')::DOUBLE AS temperature_c, (doc ->> 'humidity_pct')::DOUBLE AS humidity_pct,
       (doc ->> 'rainfall_mm')::DOUBLE AS rainfall_mm, (doc ->> 'sunlight_hours')::DOUBLE AS sunlight_hours,
       (doc ->> 'pesticide_usage_ml')::DOUBLE AS pesticide_usage_ml, (doc ->> 'ndvi_index')::DOUBLE AS ndvi_index,
       try_strptime(doc ->> 'ingested_at', '%Y-%m-%d %H:%M:%S UTC') AS ingested_at
FROM (FROM json_lines QUALIFY good AND count(*) FILTER (NOT good) OVER (PARTITION BY load_id) <= 2)
