-- uses: readings reply_slots
SELECT region_name, date_diff('microsecond', fetched_at, fetch_ts) // 86400000000 AS lead_days, count(*) AS forecasts,
       avg(abs(temperature_c - observed)) AS mae, sqrt(avg((temperature_c - observed) ** 2)) AS rmse
FROM (SELECT *, date_trunc('hour', fetch_ts) AS hour_start FROM reply_slots)
JOIN (
    SELECT region_id, date_trunc('hour', reading_ts) AS hour_start, avg(temperature_c) AS observed
    FROM readings
    GROUP BY ALL
) USING (region_id, hour_start)
JOIN farm_regions USING (region_id)
WHERE fetch_ts >= fetched_at AND temperature_c IS NOT NULL AND observed IS NOT NULL
GROUP BY ALL
