-- One row per element of the list of each valid forecast reply for a listed region.
SELECT reply_id, place, region_id, make_timestamp(epoch_us(fetched_at)) AS fetched_at,
       try_strptime(slot ->> 'dt_txt', '%Y-%m-%d %H:%M:%S') AS fetch_ts,
       try_cast(slot ->> '$.main.temp' AS DOUBLE) AS temperature_c,
       try_cast(slot ->> '$.main.humidity' AS DOUBLE) AS humidity_pct,
       if(json_exists(slot, '$.wind.speed') OR json_type(slot, '$.wind') = 'NULL',
          try_cast(slot ->> '$.wind.speed' AS DOUBLE), 0) AS wind_speed_ms,
       if(json_exists(slot, '$.rain.3h') OR json_type(slot, '$.rain') = 'NULL',
          try_cast(slot ->> '$.rain.3h' AS DOUBLE), 0) AS rainfall_mm,
       try_cast(try_cast(uv_json AS JSON) ->> 'value' AS DOUBLE) AS uv_index
FROM (
    SELECT * EXCLUDE (forecast_json, slots), unnest(slots) AS slot, generate_subscripts(slots, 1) AS place
    FROM (SELECT *, json_extract(try_cast(forecast_json AS JSON), '$.list[*]') AS slots FROM weather_replies)
    WHERE region_id IN (SELECT region_id FROM farm_regions)
)
