-- uses: messages
SELECT msg_id, farm_id, sensor_id, cut AS reading_ts, soil_moisture_pct, temperature_c, humidity_pct, received_at
FROM (SELECT *, date_trunc('second', reading_ts) AS cut FROM messages)
QUALIFY sensor_id IS NULL OR cut IS NULL
     OR row_number() OVER (PARTITION BY sensor_id, cut ORDER BY received_at, msg_id) = 1
