WITH both_tables AS (
    SELECT farm_id, region_id, make_timestamp(epoch_us(reading_ts)) AS taken,
           nullif(COLUMNS(['soil_moisture_pct', 'temperature_c', 'ndvi_index'])::VARCHAR, 'nan')::DOUBLE
    FROM (FROM past_readings UNION ALL BY NAME FROM sensor_readings)
    WHERE farm_id IS NOT NULL AND reading_ts IS NOT NULL
), farm_weeks AS (
    SELECT region_name, isoyear(taken) AS iso_year, week(taken) AS iso_week, farm_id,
           avg(soil_moisture_pct) AS moisture, avg(temperature_c) AS warmth, avg(ndvi_index) AS ndvi
    FROM both_tables JOIN farm_regions USING (region_id)
    GROUP BY ALL
)
SELECT *, count(*) OVER earlier AS earlier_years, avg(avg_moisture) OVER earlier AS usual_moisture,
       avg(avg_temp) OVER earlier AS usual_temp, avg(avg_ndvi) OVER earlier AS usual_ndvi
FROM (
    SELECT region_name, iso_year, iso_week, count(*) AS farms,
           avg(moisture) AS avg_moisture, avg(warmth) AS avg_temp, avg(ndvi) AS avg_ndvi
    FROM farm_weeks
    GROUP BY ALL
)
WINDOW earlier AS (
    PARTITION BY region_name, iso_week ORDER BY iso_year ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
