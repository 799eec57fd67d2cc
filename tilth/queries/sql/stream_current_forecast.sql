-- uses: reply_slots
SELECT region_id, fetch_ts, temperature_c, humidity_pct, wind_speed_ms, rainfall_mm, reply_id, fetched_at,
       count(*) OVER (PARTITION BY region_id, fetch_ts) AS versions
FROM reply_slots
WHERE fetch_ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY region_id, fetch_ts ORDER BY fetched_at DESC, reply_id DESC, place DESC) = 1
