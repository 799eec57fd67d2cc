-- uses: latest yields
SELECT (SELECT avg(yield_kg_per_ha) FROM yields) AS avg_yield, avg(soil_moisture_pct) AS avg_moisture,
       avg(ndvi_index) AS avg_ndvi, avg(temperature_c) AS avg_temp, avg(humidity_pct) AS avg_humidity,
       count(*) FILTER (anomaly_flag = 1) AS anomaly_count
FROM latest
