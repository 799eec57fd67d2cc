-- uses: readings slots
SELECT sensor_id, count(*) AS pairs, avg(sensed) AS avg_sensor_temp, avg(forecast) AS avg_api_temp,
       avg(abs(sensed - forecast)) AS mean_abs_gap
FROM (
    SELECT sensor_id, r.temperature_c AS sensed, s.temperature_c AS forecast
    FROM (SELECT *, row_number() OVER () AS row_key FROM readings) r
    JOIN slots s ON s.region_id = r.region_id AND reading_ts >= s.ingested_at
                AND reading_ts >= fetch_ts AND reading_ts < fetch_ts + INTERVAL 3 HOURS
    WHERE sensor_id IS NOT NULL AND sensed IS NOT NULL AND forecast IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY s.ingested_at DESC, fetch_ts DESC, forecast DESC) = 1
)
GROUP BY ALL
