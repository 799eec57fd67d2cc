-- uses: current_readings
SELECT row_number() OVER (ORDER BY sensor_id) AS grid_position, sensor_id, reading_ts, soil_moisture_pct
FROM current_readings
QUALIFY grid_position <= 50
