-- uses: readings
SELECT date_trunc('hour', reading_ts) AS hour_start, count(*) AS readings,
       avg(temperature_c) AS avg_temp, avg(humidity_pct) AS avg_humidity
FROM readings
WHERE reading_ts IS NOT NULL
GROUP BY ALL
