-- uses: messages farm_rows
-- Sensor messages (with msg_id) and the farm file's rows (with src_row) as they are stored.
SELECT *, greatest(anomaly_moisture, anomaly_temp, anomaly_humidity) AS anomaly_flag
FROM (
    SELECT *,
           CASE WHEN sunlight_hours >= 0
                THEN round(0.0023 * (temperature_c + 17.8) * sqrt(sunlight_hours) * 0.408, 3) END AS et0_computed,
           coalesce(soil_moisture_pct NOT BETWEEN 12 AND 43, false)::BIGINT AS anomaly_moisture,
           coalesce(temperature_c NOT BETWEEN 16 AND 33, false)::BIGINT AS anomaly_temp,
           coalesce(humidity_pct NOT BETWEEN 42 AND 88, false)::BIGINT AS anomaly_humidity
    FROM (
        SELECT msg_id, src_row, received_at AS ingested_at,
               farm_id, sensor_id, crop_type, coalesce(region_id, 0) AS region_id, region_name,
               date_trunc('second', reading_ts) AS reading_ts,
               round_even(COLUMNS(['soil_moisture_pct', 'soil_ph', 'temperature_c', 'humidity_pct', 'rainfall_mm',
                                   'sunlight_hours', 'pesticide_usage_ml', 'ndvi_index']) * 100, 0) / 100
        FROM (
            SELECT * REPLACE (
                if(soil_moisture_pct < 10, 10, if(soil_moisture_pct > 45, 45, soil_moisture_pct)) AS soil_moisture_pct,
                if(soil_ph < 5.5, 5.5, if(soil_ph > 7.5, 7.5, soil_ph)) AS soil_ph,
                if(temperature_c < 15, 15, if(temperature_c > 35, 35, temperature_c)) AS temperature_c,
                if(humidity_pct < 40, 40, if(humidity_pct > 90, 90, humidity_pct)) AS humidity_pct,
                if(ndvi_index < 0.3, 0.3, if(ndvi_index > 0.9, 0.9, ndvi_index)) AS ndvi_index
            )
            FROM (FROM messages UNION ALL BY NAME FROM farm_rows)
        )
        LEFT JOIN farm_regions USING (region_name)
    )
)
