-- uses: csv_records
-- The distinct readable lines of the farm files, before nulls are filled.
SELECT min(line_id) AS line_id, cell['farm_id'] AS farm_id, cell['sensor_id'] AS sensor_id,
       cell['region'] AS region_name, cell['crop_type'] AS crop_type,
       cell['soil_moisture_%']::DOUBLE AS soil_moisture_pct, cell['soil_pH']::DOUBLE AS soil_ph,
       cell['temperature_C']::DOUBLE AS temperature_c, cell['humidity_%']::DOUBLE AS humidity_pct,
       cell['rainfall_mm']::DOUBLE AS rainfall_mm, cell['sunlight_hours']::DOUBLE AS sunlight_hours,
       cell['pesticide_usage_ml']::DOUBLE AS pesticide_usage_ml, cell['NDVI_index']::DOUBLE AS ndvi_index,
       cell['yield_kg_per_hectare']::DOUBLE AS yield_kg_per_hectare,
       cell['sowing_date']::DATE AS sowing_date, cell['harvest_date']::DATE AS harvest_date,
       cell['total_days']::BIGINT AS total_days,
       cell['irrigation_type'] AS irrigation_type, cell['fertilizer_type'] AS fertilizer_type,
       cell['latitude']::DOUBLE AS latitude, cell['longitude']::DOUBLE AS longitude,
       cell['timestamp']::TIMESTAMP AS recorded_at, cell['crop_disease_status'] AS crop_disease_status
FROM csv_records
WHERE file_kind = 'farms'
GROUP BY ALL
