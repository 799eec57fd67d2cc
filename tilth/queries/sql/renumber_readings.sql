-- uses: readings
SELECT row_number() OVER (ORDER BY ingested_at, reading_id, sensor_id, reading_ts) AS new_id,
       reading_id AS old_id, sensor_id, reading_ts, ingested_at
FROM (SELECT DISTINCT * FROM readings)
