-- uses: readings slots same_day_pairs
SELECT region_name, reading_date, readings, coalesce(slots, 0) AS slots,
       sensor_temp, api_temp, sensor_humidity, api_humidity, mean_abs_temp_gap
FROM (
    SELECT region_id, reading_date, count(*) AS readings,
           avg(temperature_c) AS sensor_temp, avg(humidity_pct) AS sensor_humidity
    FROM readings
    GROUP BY ALL
)
JOIN farm_regions USING (region_id)
JOIN (
    SELECT region_name, reading_ts::DATE AS reading_date, avg(abs(sensor_temp - api_temp)) AS mean_abs_temp_gap
    FROM same_day_pairs
    GROUP BY ALL
) USING (region_name, reading_date)
LEFT JOIN (
    SELECT region_id, fetch_ts::DATE AS reading_date, count(*) AS slots,
           avg(temperature_c) AS api_temp, avg(humidity_pct) AS api_humidity
    FROM slots
    GROUP BY ALL
) USING (region_id, reading_date)
