SELECT 'farm_regions' AS table_name, count(*) AS total_rows, coalesce(max(region_id), 0) + 1 AS next_id
FROM farm_regions
UNION ALL SELECT 'farm_registry', count(*), NULL FROM farm_registry
UNION ALL SELECT 'sensor_readings', count(*), coalesce(max(reading_id), 0) + 1 FROM sensor_readings
UNION ALL SELECT 'harvests', count(*), coalesce(max(yield_id), 0) + 1 FROM harvests
UNION ALL SELECT 'weather_slots', count(*), coalesce(max(weather_id), 0) + 1 FROM weather_slots
