-- uses: readings yields
-- The regional figures, over all pairs of a reading and a harvest of its farm.
SELECT g.region_name, count(DISTINCT farm_id) AS active_farms,
       round(avg(soil_moisture_pct), 2) AS avg_moisture, round(avg(temperature_c), 2) AS avg_temp,
       round(avg(humidity_pct), 2) AS avg_humidity, round(avg(readings.ndvi_index), 3) AS avg_ndvi,
       count(*) FILTER (anomaly_flag = 1) AS anomaly_count, round(avg(yield_kg_per_ha), 1) AS avg_yield
FROM readings
JOIN farm_regions g USING (region_id)
LEFT JOIN yields USING (farm_id)
GROUP BY ALL
