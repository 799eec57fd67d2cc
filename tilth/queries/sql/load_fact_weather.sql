-- uses: reply_slots
SELECT (SELECT coalesce(max(weather_id), 0) FROM weather_slots)
           + row_number() OVER (ORDER BY reply_id, place) AS weather_id,
       region_id, region_name, fetch_ts, temperature_c, humidity_pct, wind_speed_ms, rainfall_mm, uv_index,
       latitude AS api_lat, longitude AS api_lon
FROM reply_slots
JOIN farm_regions USING (region_id)
