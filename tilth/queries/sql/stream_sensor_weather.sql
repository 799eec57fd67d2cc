-- uses: messages reply_slots
-- A slot that covers a time began in the same clock hour or in one of the three before.
SELECT msg_id, region_name, reading_ts, m.temperature_c AS sensor_temp, s.temperature_c AS api_temp,
       m.humidity_pct AS sensor_humidity, s.humidity_pct AS api_humidity, reply_id
FROM messages m
JOIN farm_regions g USING (region_name)
LEFT JOIN (SELECT *, date_trunc('hour', fetch_ts) + to_hours(unnest([0, 1, 2, 3])) AS hour_start FROM reply_slots) s
    ON s.region_id = g.region_id AND hour_start = date_trunc('hour', reading_ts)
   AND reading_ts BETWEEN fetched_at AND fetched_at + INTERVAL 24 HOURS
   AND reading_ts >= fetch_ts AND reading_ts < fetch_ts + INTERVAL 3 HOURS
WHERE reading_ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY msg_id ORDER BY fetched_at DESC, reply_id DESC, place DESC) = 1
