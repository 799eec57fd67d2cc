-- uses: graded
SELECT farm_id, min(reading_ts) AS start_ts, max(reading_ts) AS end_ts, count(*) AS readings,
       min(soil_moisture_pct) AS min_moisture, max(temperature_c) AS max_temp
FROM (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY farm_id ORDER BY reading_ts) AS incident
    FROM (
        SELECT *, reading_ts - INTERVAL 6 HOURS
                      > lag(reading_ts) OVER (PARTITION BY farm_id ORDER BY reading_ts) AS after_pause
        FROM graded
        WHERE farm_id IS NOT NULL AND dashboard_severity = 'Critical'
          AND ingested_at BETWEEN reading_ts AND reading_ts + INTERVAL 24 HOURS
    )
)
GROUP BY farm_id, incident
