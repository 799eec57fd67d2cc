-- uses: messages
SELECT sensor_id, metric, count(*) AS clamped, min(x) AS lowest, max(x) AS highest
FROM (FROM messages UNPIVOT (x FOR metric IN (soil_moisture_pct, temperature_c, humidity_pct, soil_ph, ndvi_index)))
JOIN (VALUES
    ('soil_moisture_pct', 10, 45), ('temperature_c', 15, 35), ('humidity_pct', 40, 90),
    ('soil_ph', 5.5, 7.5), ('ndvi_index', 0.3, 0.9)
) ranges(metric, low, high) USING (metric)
WHERE x NOT BETWEEN low AND high
GROUP BY ALL
