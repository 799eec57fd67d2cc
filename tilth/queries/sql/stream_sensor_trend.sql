-- uses: readings
SELECT g.region_name, date_trunc('hour', reading_ts) AS hour_start, count(*) AS readings,
       avg(temperature_c) AS avg_temp, avg(humidity_pct) AS avg_humidity
FROM readings
JOIN farm_regions g USING (region_id)
WHERE ingested_at BETWEEN reading_ts AND reading_ts + INTERVAL 24 HOURS
GROUP BY ALL
