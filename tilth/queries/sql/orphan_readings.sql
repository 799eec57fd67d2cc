-- uses: readings
SELECT farm_id, count(*) AS orphan_readings, min(reading_ts) AS first_ts, max(reading_ts) AS last_ts
FROM readings
ANTI JOIN farm_registry USING (farm_id)
GROUP BY ALL
