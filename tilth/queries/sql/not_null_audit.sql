SELECT 'farm_regions' AS table_name, name AS column_name, value AS violations FROM (UNPIVOT (
    SELECT count(*) - count(COLUMNS(['region_id', 'region_name', 'latitude', 'longitude'])) FROM farm_regions
) ON COLUMNS(*))
UNION ALL SELECT 'farm_registry', 'farm_id', count(*) - count(farm_id) FROM farm_registry
UNION ALL SELECT 'sensor_readings', * FROM (UNPIVOT (
    SELECT count(*) - count(COLUMNS(['reading_id', 'ingested_at'])) FROM sensor_readings
) ON COLUMNS(*))
UNION ALL SELECT 'harvests', * FROM (UNPIVOT (
    SELECT count(*) - count(COLUMNS(['yield_id', 'created_at'])) FROM harvests
) ON COLUMNS(*))
UNION ALL SELECT 'weather_slots', * FROM (UNPIVOT (
    SELECT count(*) - count(COLUMNS(['weather_id', 'region_id', 'region_name', 'api_lat', 'api_lon', 'ingested_at']))
    FROM weather_slots
) ON COLUMNS(*))
