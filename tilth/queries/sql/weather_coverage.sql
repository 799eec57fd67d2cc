-- uses: slots
SELECT count(*) AS total_rows, min(fetch_ts) AS earliest_forecast, max(fetch_ts) AS latest_forecast,
       max(ingested_at) AS last_ingested, count(DISTINCT fetch_ts::DATE) AS forecast_days,
       count(DISTINCT region_name) AS regions
FROM slots
