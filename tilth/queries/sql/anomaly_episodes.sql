-- uses: readings
WITH moments AS (
    SELECT sensor_id, reading_ts, max(anomaly_flag) AS flagged,
           min(soil_moisture_pct) AS moisture, max(temperature_c) AS temperature
    FROM readings
    WHERE sensor_id IS NOT NULL AND reading_ts IS NOT NULL
    GROUP BY ALL
)
SELECT sensor_id, min(reading_ts) AS start_ts, max(reading_ts) AS end_ts, count(*) AS moments,
       min(moisture) AS min_moisture, max(temperature) AS max_temp
FROM (
    SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY reading_ts)
              - row_number() OVER (PARTITION BY sensor_id, flagged ORDER BY reading_ts) AS run
    FROM moments
)
WHERE flagged = 1
GROUP BY sensor_id, run
