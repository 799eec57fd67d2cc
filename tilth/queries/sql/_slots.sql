-- The stored forecasts with NaN as null and times as UTC wall clock.
SELECT weather_id, region_id, region_name, make_timestamp(epoch_us(fetch_ts)) AS fetch_ts,
       nullif(COLUMNS('_(c|pct|ms|mm|index|lat|lon)$')::VARCHAR, 'nan')::DOUBLE,
       make_timestamp(epoch_us(ingested_at)) AS ingested_at
FROM weather_slots
