-- uses: slots reply_slots
SELECT region_id, fetch_ts, temperature_c, humidity_pct, wind_speed_ms, rainfall_mm, issued_at, origin
FROM (
    SELECT *, ingested_at AS issued_at, 'stored' AS origin, weather_id AS source_id
    FROM slots SEMI JOIN farm_regions USING (region_id)
    UNION ALL BY NAME
    SELECT *, fetched_at AS issued_at, 'reply' AS origin, reply_id AS source_id FROM reply_slots
)
WHERE fetch_ts IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY region_id, fetch_ts
    ORDER BY issued_at DESC, origin, source_id DESC, place DESC,
             temperature_c DESC, humidity_pct DESC, wind_speed_ms DESC, rainfall_mm DESC
) = 1
