-- uses: readings
SELECT reading_id, sensor_id, reading_ts AS old_ts,
       reading_ts - INTERVAL 168 HOURS + to_minutes(
           20 * ((row_number() OVER (PARTITION BY reading_ts ORDER BY reading_id, sensor_id) - 1) % 504)
       ) AS new_ts
FROM readings
WHERE reading_ts IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY reading_ts) > (SELECT greatest(count(*) / 100, 1) FROM sensor_readings)
