-- uses: farm_rows
SELECT count(*) AS survey_rows, count(DISTINCT farm_id) AS farms, avg(yield_kg_per_hectare) AS avg_yield,
       avg(ndvi_index) AS avg_ndvi, avg(soil_moisture_pct) AS avg_moisture, avg(temperature_c) AS avg_temp,
       avg(humidity_pct) AS avg_humidity, avg(soil_ph) AS avg_ph
FROM farm_rows
