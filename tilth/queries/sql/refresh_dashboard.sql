-- uses: readings registered_yields current_readings profiles
-- An item is what makes a row of a panel distinct, together with the region it counts for.
WITH listed AS (FROM readings SEMI JOIN farm_regions USING (region_id)),
items(panel, region_id, item) AS (
    SELECT unnest(['zone_health', 'zone_sensor_summary']), region_id, region_id::VARCHAR FROM listed
    UNION SELECT 'sensor_trend', region_id, date_trunc('hour', reading_ts)::VARCHAR FROM readings
    UNION SELECT 'yield_by_crop_region', region_id, json_array(crop_type, region_id)::VARCHAR FROM registered_yields
    UNION SELECT 'moisture_grid', region_id, sensor_id FROM current_readings
    UNION SELECT 'alert_feed', region_id, (row_number() OVER ())::VARCHAR FROM listed WHERE anomaly_flag = 1
    UNION SELECT 'npk_vs_optimal', region_id, crop_type FROM soil_tests JOIN profiles USING (crop_type, region_id)
),
choices AS (
    SELECT *, unnest(['kpi_strip', 'zone_health', 'sensor_trend', 'yield_by_crop_region', 'moisture_grid',
                      'alert_feed', 'npk_vs_optimal', 'zone_sensor_summary']) AS panel
    FROM (SELECT region_id, region_name FROM farm_regions UNION ALL SELECT NULL, NULL)
)
SELECT region_name, c.panel,
       CASE c.panel WHEN 'kpi_strip' THEN 1
                    WHEN 'moisture_grid' THEN least(count(DISTINCT item), 50)
                    WHEN 'alert_feed' THEN least(count(DISTINCT item), 20)
                    ELSE count(DISTINCT item) END AS panel_rows
FROM choices c
LEFT JOIN items i ON i.panel = c.panel AND (c.region_id IS NULL OR i.region_id = c.region_id)
GROUP BY region_name, c.panel
