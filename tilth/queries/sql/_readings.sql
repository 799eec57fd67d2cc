-- The stored readings with NaN as null, times as UTC wall clock, and the derived columns.
SELECT *, greatest(anomaly_moisture, anomaly_temp, anomaly_humidity) AS anomaly_flag
FROM (
    SELECT *, reading_ts::DATE AS reading_date,
           CASE WHEN sunlight_hours >= 0
                THEN round(0.0023 * (temperature_c + 17.8) * sqrt(sunlight_hours) * 0.408, 3) END AS et0_computed,
           coalesce(soil_moisture_pct NOT BETWEEN 12 AND 43, false)::BIGINT AS anomaly_moisture,
           coalesce(temperature_c NOT BETWEEN 16 AND 33, false)::BIGINT AS anomaly_temp,
           coalesce(humidity_pct NOT BETWEEN 42 AND 88, false)::BIGINT AS anomaly_humidity
    FROM (
        SELECT reading_id, farm_id, sensor_id, crop_type, region_id, region_name,
               make_timestamp(epoch_us(COLUMNS(['reading_ts', 'ingested_at']))),
               nullif(COLUMNS('_(pct|ph|c|mm|hours|ml|index)$')::VARCHAR, 'nan')::DOUBLE
        FROM sensor_readings
    )
)
