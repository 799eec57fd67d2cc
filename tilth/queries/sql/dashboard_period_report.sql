-- uses: readings
WITH periods (period, first_ts) AS (
    VALUES ('chosen', TIMESTAMP '2025-06-22 12:00:00'), ('previous', TIMESTAMP '2025-06-15 12:00:00')
), in_period AS (
    FROM readings JOIN periods ON reading_ts >= first_ts AND reading_ts < first_ts + INTERVAL 7 DAY
), newest AS (
    SELECT period, r.region_id, avg(soil_moisture_pct) AS latest_moisture
    FROM (FROM in_period QUALIFY reading_ts = max(reading_ts) OVER (PARTITION BY period, farm_id)) r
    JOIN farm_registry USING (farm_id)
    GROUP BY ALL
)
SELECT period, g.region_name, count(reading_ts) AS readings, count(DISTINCT farm_id) AS active_farms,
       avg(temperature_c) AS avg_temp, avg(humidity_pct) AS avg_humidity, avg(soil_moisture_pct) AS avg_moisture,
       count(*) FILTER (anomaly_flag = 1) AS alerts,
       count(*) FILTER (anomaly_flag = 1 AND (soil_moisture_pct < 14 OR temperature_c > 32)) AS critical_alerts,
       max(latest_moisture) AS latest_moisture
FROM (FROM periods, farm_regions) g
LEFT JOIN in_period USING (period, region_id)
LEFT JOIN newest USING (period, region_id)
GROUP BY ALL
