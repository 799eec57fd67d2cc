-- uses: readings
SELECT g.region_name, count(*) AS readings, avg(temperature_c) AS avg_temp, avg(humidity_pct) AS avg_humidity,
       avg(soil_moisture_pct) AS avg_moisture, avg(rainfall_mm) AS avg_rainfall
FROM readings
JOIN farm_regions g USING (region_id)
GROUP BY ALL
