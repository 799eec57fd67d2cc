WITH primary_keys(table_name, column_name, key_value) AS (
    SELECT 'farm_regions', 'region_id', region_id::VARCHAR FROM farm_regions
    UNION ALL SELECT 'farm_registry', 'farm_id', farm_id FROM farm_registry
    UNION ALL SELECT 'sensor_readings', 'reading_id', reading_id::VARCHAR FROM sensor_readings
    UNION ALL SELECT 'harvests', 'yield_id', yield_id::VARCHAR FROM harvests
    UNION ALL SELECT 'weather_slots', 'weather_id', weather_id::VARCHAR FROM weather_slots
),
foreign_keys(table_name, column_name, key_value) AS (
    SELECT 'farm_registry', 'region_id', region_id::VARCHAR FROM farm_registry
    UNION ALL SELECT 'sensor_readings', 'region_id', region_id::VARCHAR FROM sensor_readings
    UNION ALL SELECT 'harvests', 'region_id', region_id::VARCHAR FROM harvests
    UNION ALL SELECT 'weather_slots', 'region_id', region_id::VARCHAR FROM weather_slots
    UNION ALL SELECT 'sensor_readings', 'farm_id', farm_id FROM sensor_readings
    UNION ALL SELECT 'harvests', 'farm_id', farm_id FROM harvests
),
offending AS (
    FROM primary_keys QUALIFY key_value IS NULL OR count(*) OVER (PARTITION BY table_name, key_value) > 1
    UNION ALL
    FROM foreign_keys ANTI JOIN primary_keys USING (column_name, key_value)
)
SELECT declared.*, count(offending.table_name) AS violations
FROM (VALUES
    ('farm_regions', 'PRIMARY KEY', 'region_id', NULL, NULL),
    ('farm_registry', 'PRIMARY KEY', 'farm_id', NULL, NULL),
    ('sensor_readings', 'PRIMARY KEY', 'reading_id', NULL, NULL),
    ('harvests', 'PRIMARY KEY', 'yield_id', NULL, NULL),
    ('weather_slots', 'PRIMARY KEY', 'weather_id', NULL, NULL),
    ('farm_registry', 'FOREIGN KEY', 'region_id', 'farm_regions', 'region_id'),
    ('sensor_readings', 'FOREIGN KEY', 'region_id', 'farm_regions', 'region_id'),
    ('harvests', 'FOREIGN KEY', 'region_id', 'farm_regions', 'region_id'),
    ('weather_slots', 'FOREIGN KEY', 'region_id', 'farm_regions', 'region_id'),
    ('sensor_readings', 'FOREIGN KEY', 'farm_id', 'farm_registry', 'farm_id'),
    ('harvests', 'FOREIGN KEY', 'farm_id', 'farm_registry', 'farm_id')
) declared(table_name, constraint_type, column_name, references_table, references_column)
LEFT JOIN offending USING (table_name, column_name)
GROUP BY ALL
