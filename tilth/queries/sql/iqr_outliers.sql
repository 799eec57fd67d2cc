-- uses: readings
WITH measured AS (
    FROM readings UNPIVOT (metric_value FOR metric IN (
        soil_moisture_pct, soil_ph, temperature_c, humidity_pct, rainfall_mm, sunlight_hours, pesticide_usage_ml,
        ndvi_index
    ))
),
quartiles AS (
    SELECT metric, quantile_cont(metric_value, 0.25) AS q1, quantile_cont(metric_value, 0.75) AS q3
    FROM measured
    GROUP BY ALL
)
SELECT reading_id, sensor_id, reading_ts, metric, metric_value,
       q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence
FROM measured
JOIN quartiles USING (metric)
WHERE metric_value NOT BETWEEN low_fence - 1e-9 AND high_fence + 1e-9
