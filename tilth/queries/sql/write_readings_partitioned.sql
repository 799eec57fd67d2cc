-- uses: readings
SELECT reading_date, count(*) AS total_rows, count(*) FILTER (anomaly_flag = 1) AS flagged_rows,
       min(reading_ts) AS first_ts, max(reading_ts) AS last_ts
FROM readings
GROUP BY ALL
