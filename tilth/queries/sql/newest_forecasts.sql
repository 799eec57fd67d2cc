-- uses: slots
FROM slots
ORDER BY fetch_ts DESC NULLS LAST, weather_id DESC, region_id, region_name, temperature_c, humidity_pct,
         wind_speed_ms, rainfall_mm, uv_index, api_lat, api_lon, ingested_at
LIMIT 10
