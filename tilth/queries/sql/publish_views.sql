-- uses: latest zones anomalies registered_yields same_day_pairs
SELECT 'vw_latest_readings' AS view_name, count(*) AS total_rows, 24::BIGINT AS column_count FROM latest
UNION ALL SELECT 'vw_zone_summary', count(*), 8 FROM zones
UNION ALL SELECT 'vw_anomaly_log', count(*), 13 FROM anomalies
UNION ALL SELECT 'vw_yield_analysis', count(*), 16 FROM registered_yields
UNION ALL SELECT 'vw_sensor_weather', count(*), 10 FROM same_day_pairs
