-- uses: readings yields
SELECT s.*, count(reading_id) AS readings, count(*) FILTER (anomaly_flag = 1) AS anomaly_count,
       avg(soil_moisture_pct) AS avg_moisture, avg(temperature_c) AS avg_temp, avg(ndvi_index) AS avg_ndvi
FROM (
    SELECT farm_id, sowing_date, harvest_date, avg(yield_kg_per_ha) AS avg_yield
    FROM yields
    WHERE farm_id IS NOT NULL AND sowing_date IS NOT NULL AND harvest_date IS NOT NULL
    GROUP BY ALL
) s
LEFT JOIN readings r ON r.farm_id = s.farm_id AND reading_date BETWEEN sowing_date AND harvest_date
GROUP BY ALL
