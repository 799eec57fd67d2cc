-- uses: readings
SELECT farm_id, reading_date, count(*) AS readings, count(*) FILTER (anomaly_flag = 1) AS anomaly_count,
       avg(soil_moisture_pct) AS avg_moisture, avg(temperature_c) AS avg_temp, avg(ndvi_index) AS avg_ndvi,
       max(weekly) AS avg_moisture_7d
FROM (
    SELECT *, avg(soil_moisture_pct) OVER (
               PARTITION BY farm_id ORDER BY reading_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW
           ) AS weekly
    FROM readings
    WHERE farm_id IS NOT NULL AND reading_ts IS NOT NULL
)
GROUP BY ALL
